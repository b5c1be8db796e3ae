"""Repair of conversations against a plain search for the cheapest edits; all turns here are made up."""

import hashlib
import random
from functools import cache

import pytest
from retail_metrics.llm import turn_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def fault_of(rows, i):
    role, text = rows[i]
    if not text.strip(" \t\n\x0b\f\r"):
        return "blank"
    if (role, text) in rows[:i]:
        return "duplicate"
    return "" if text.rstrip(" \t\n\x0b\f\r")[-1] in ".!?" else "truncated"


def cheapest(rows):
    """(cost, letters, repaired texts), by trying every edit at every turn."""

    @cache
    def rest(i, last, inserts):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        to = NEXT[last]
        if inserts < 3:
            cost, letters, texts = rest(i, to, inserts + 1)
            ways.append((cost + 2, "I" + letters, (f"{ROLES[to]}:", *texts)))
        if i < len(rows):
            role, text = rows[i]
            cost, letters, texts = rest(i + 1, last, 0)
            ways.append((cost + 3, "D" + letters, texts))
            fault = fault_of(rows, i)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                cost, letters, texts = rest(i + 1, to, 0)
                ways.append((cost + 2 + extra, "R" + letters, (f"{ROLES[to]}:{text}", *texts)))
                if role[0] == to or (role[0] == "s" and last == ""):
                    cost, letters, texts = rest(i + 1, role[0], 0)
                    ways.append((cost + extra, "K" + letters, (f"{role}:{text}", *texts)))
        return min(ways, default=(10**9, "", ()))

    return rest(0, "", 0)


def expected(rows):
    """``rows`` are (turn, role, text) with possible nulls, in order."""
    said = [(role or " ", " " if text is None else text) for _, role, text in rows]
    faults = [fault_of(said, i) for i in range(len(said))]
    cost, letters, texts = cheapest(tuple(said))
    turns = sorted({t for t, _, _ in rows if t is not None})
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    digest = hashlib.sha256("\n".join(texts).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?\n", "well", "", " \t", None, "Ünd so weiter…", "ok"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "User"]
    made = {}
    for i in range(300):
        turns = sorted(rng.sample(range(-3, 12), rng.randint(1, 9)))
        made[i] = [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}{rng.choice('.. ')}") for t in turns]
        if i % 10 == 0:
            made[i] = [(None, *made[i][0][1:]), *made[i][1:]]
        if i % 7 == 0:
            made[i].append(made[i][-1])  # a repeated row
    made[None] = [(0, "assistant", "First."), (1, "assistant", "Second.")]
    made[1 << 60] = [(None, "user", "Only.")]
    return made


def test_report_matches_plain_search(spark, conversations):
    rows = [(key, *turn, "x", 1) for key, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string, step int")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(turns).collect()}
    assert got == {key: expected(turns) for key, turns in conversations.items()}


def test_edits_give_the_repaired_conversation_in_order(spark, conversations):
    rows = [(key, *turn) for key, turns in conversations.items() if key is not None for turn in turns]
    edits = turn_repair.repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for key, turns in conversations.items():
        own = sorted((e for e in edits if e.conv_id == key and key is not None), key=lambda e: e.step)
        if own:
            kept = [f"{e.repaired_role}:{e.text}" for e in own if e.edit != "D"]
            assert hashlib.sha256("\n".join(kept).encode()).hexdigest() == expected(turns)[-1]
            assert [e.turn for e in own if e.edit != "I"] == [t for t, _, _ in turns]


def test_conversation_longer_than_many_batches(spark):
    """The state is carried from batch to batch: 30,000 turns of alternating roles need no edit, one missing turn needs one."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        ids = spark.range(30_000).where("id <> 15001")
        turns = ids.selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
        report = turn_repair.repair_report(turns).first()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 15001 + "I" + "K" * 14998


def test_no_turns(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
