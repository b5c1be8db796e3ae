"""Repairing the order of roles in conversations at least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns are kept, given another role, deleted or inserted so
that each conversation gets sound at the least cost.

Conversations are dealt to tasks and sorted by turn, then read as a stream. Going
forward, a task carries only the cheapest way into each of four situations from
one Arrow batch to the next, and writes one byte a situation beside each turn:
where that way came from. Spark's sort then turns the stream round, spilling to
disk when a conversation is too long for memory, and going backward the task
follows those marks to the edits. So a conversation of any length takes the
memory of one batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_metrics.llm.tables import small_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
EDITS = KEEP + REROLE + DELETE
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Situations between turns: nothing kept yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MOST_INSERTS = 2  # a third one would lead back to an earlier situation

Front = tuple[tuple[int, int] | None, ...]
"""For each situation the extra cost over the cheapest and the rank of its edits in ASCII order; None if out of reach."""

FIRST: Front = ((0, 0), None, None, None)


def after_inserts(state: int, count: int) -> int:
    for _ in range(count):
        state = NEXT[state]
    return state


@cache
def advance(front: Front, initial: str, fault: str) -> tuple[Front, int]:
    """Take one more turn: the next front, and a byte per situation that tells where it came from.

    Edits are written I, I, then K, R or D, so no two ways to the same turn have
    one's letters beginning the other's: comparing the earlier parts first is exact.
    """
    ways: dict[int, list[tuple[int, int, str, int]]] = {}
    for state, inserts in product(range(4), range(MOST_INSERTS + 1)):
        if front[state] is None:
            continue
        at, rank = after_inserts(state, inserts), front[state][1]
        cost = front[state][0] + INSERT_COST * inserts
        steps = [(DELETE, at, DELETE_COST)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            steps.append((REROLE, NEXT[at], REROLE_COST + extra))
            to = INITIAL.get(initial)
            if to is not None and (to == NEXT[at] or (to == SYSTEM and at == START)):
                steps.append((KEEP, to, extra))
        for edit, to, more in steps:
            ways.setdefault(to, []).append((cost + more, rank, INSERT * inserts + edit, state))
    best = {to: min(found) for to, found in ways.items()}
    least = min(way[0] for way in best.values())
    ranks = {way[1:3]: i for i, way in enumerate(sorted(best.values(), key=lambda way: way[1:3]))}
    marks = 0
    for to, (_, _, letters, state) in best.items():
        marks |= (state | (len(letters) - 1) << 2 | EDITS.index(letters[-1]) << 4) << 8 * to
    return tuple((best[to][0] - least, ranks[best[to][1:3]]) if to in best else None for to in range(4)), marks


@cache
def finish(front: Front) -> int:
    """The situation of the cheapest end, and the turns still to insert in bits 2 and 3."""
    ends = []
    for state, inserts in product(range(4), range(MOST_INSERTS + 1)):
        if front[state] is not None and after_inserts(state, inserts) in COMPLETE:
            ends.append((front[state][0] + INSERT_COST * inserts, front[state][1], inserts, state))
    _, _, inserts, state = min(ends)
    return state | inserts << 2


def sorted_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their first fault; each conversation lies in one partition, in order.

    Keys and turn numbers are handed on as text, since pandas would turn a column of
    numbers with nulls into inexact ones.
    """
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(key).cast("string").alias("key"), F.col(turn).cast("long").alias("turn"), said(role).alias("role"), said(text).alias("text"))
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise("")
    # Copies are numbered within the same partitions, which takes a sort but no further exchange.
    numbered = rows.repartition("key").withColumn("copy", F.expr("row_number() OVER (PARTITION BY key, role, text ORDER BY turn)"))
    ordered = numbered.withColumn("fault", fault).sortWithinPartitions("key", "turn", "role", "text")
    return ordered.select("key", F.col("turn").cast("string").alias("turn"), "role", "text", "fault")


def mark_ways(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Forward: number each conversation's turns and mark where each situation came from."""
    key, front, place = object(), FIRST, 0
    for batch in batches:
        places, marks, ends = [], [], []
        for own, role, fault in zip(batch["key"], batch["role"], batch["fault"], strict=True):
            if own != key:
                key, front, place = own, FIRST, 0
            place += 1
            front, mark = advance(front, role[:1], fault)
            places.append(place)
            marks.append(mark)
            ends.append(finish(front))
        yield batch.assign(place=places, marks=marks, end=ends)


def follow_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Backward: the edits of each conversation, last one first."""
    key, state = object(), START
    for batch in batches:
        edits = []

        def insert(own: str, place: int, state: int, count: int) -> None:
            for i in range(count, 0, -1):
                edits.append((own, 4 * place + i, INSERT, "", None, None, "", ROLE[after_inserts(state, i)]))

        for own, turn, role, text, fault, place, marks, end in batch.itertuples(index=False, name=None):
            if own != key:
                key, state = own, end & 3
                insert(own, place + 1, state, end >> 2)
            mark = marks >> 8 * state & 255
            edit = EDITS[mark >> 4]
            repaired = {KEEP: role, REROLE: ROLE.get(state), DELETE: None}[edit]
            edits.append((own, 4 * place + 3, edit, fault, turn, role, text, repaired))
            state = mark & 3
            insert(own, place, state, mark >> 2 & 3)
        yield pd.DataFrame(edits, columns=["key", "step", "edit", "fault", "turn", "role", "text", "repaired_role"])


def repaired_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit: key, step, edit, fault, turn, role, text, repaired_role.

    The rows of a conversation that aren't deleted (edit ``D``), in order of ``step``,
    are the repaired conversation: kept turns (``K``), turns with another role (``R``,
    see ``repaired_role``) and inserted ones without text (``I``). Of the cheapest
    repairs, the one whose letters come first in ASCII order is taken.

    A turn's fault is the first that holds of: blank, a duplicate of an earlier turn's
    role and text, truncated (its text ends in none of ``.!?``), or none. Blank and
    duplicate turns are always deleted. Roles are told apart by their first letter.
    Turns are sorted by number, nulls first, ties by role and text. A null role or text
    counts as one space, rows with a null key form one conversation, and other columns
    are ignored. Each conversation's edits lie in one partition, sorted.
    """
    small_batches(turns.sparkSession)
    kind = {name: turns.schema[column].dataType.simpleString() for name, column in (("key", key), ("turn", turn))}
    ordered = sorted_turns(turns, key, turn, role, text)
    said = "key string, turn string, role string, text string, fault string"
    marked = ordered.mapInPandas(mark_ways, f"{said}, place long, marks long, end int")
    edits = marked.sortWithinPartitions("key", F.desc("place")).mapInPandas(
        follow_marks, "key string, step long, edit string, fault string, turn string, role string, text string, repaired_role string"
    )
    typed = edits.withColumn("key", F.col("key").cast(kind["key"])).withColumn("turn", F.col("turn").cast(kind["turn"]))
    return typed.sortWithinPartitions("key", "step").withColumnRenamed("key", key)


class Report:
    """Running totals of one conversation's edits."""

    def __init__(self, key: str | None) -> None:
        self.key, self.audit, self.hash, self.texts = key, [], hashlib.sha256(), 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, ""), 0)
        self.illegal = self.cost = self.distinct = 0
        self.initial = self.first = self.turn = None

    def add(self, edit: str, fault: str, turn: str | None, role: str | None, text: str, repaired: str | None) -> None:
        self.audit.append(edit)
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        if repaired is not None:
            self.hash.update(f"{chr(10) if self.texts else ''}{repaired}:{text}".encode())
            self.texts += 1
        if edit == INSERT:
            return
        self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if turn is not None and turn != self.turn:
            self.first, self.turn, self.distinct = self.first or turn, turn, self.distinct + 1

    def row(self) -> tuple:
        gaps = int(self.turn) - int(self.first) + 1 - self.distinct if self.distinct else 0
        return self.key, gaps, *(self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


REPORT = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns``: what was wrong with it, the edits' letters, and a digest of the result.

    ``gaps`` counts the missing numbers between the first and last turn; ``illegal``
    the neighbours whose roles can't follow each other, before the repair.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for own, *edit in batch.itertuples(index=False, name=None):
                if now is None or own != now.key:
                    if now is not None:
                        done.append(now.row())
                    now = Report(own)
                now.add(*edit)
            yield pd.DataFrame(done, columns=["key", *REPORT])
        if now is not None:
            yield pd.DataFrame([now.row()], columns=["key", *REPORT])

    edits = repaired_turns(turns, key)
    kind = edits.schema[key].dataType.simpleString()
    text = edits.select(F.col(key).cast("string").alias("key"), "edit", "fault", F.col("turn").cast("string").alias("turn"), "role", "text", "repaired_role")
    counts = ", ".join(f"{name} long" for name in REPORT[:6])
    rows = text.mapInPandas(report, f"key string, {counts}, audit string, repaired_sha256 string")
    return rows.select(F.col("key").cast(kind).alias(key), *REPORT)
