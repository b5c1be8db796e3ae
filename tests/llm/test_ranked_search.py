"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from retail_metrics.llm import ranked_search
from retail_metrics.llm.tables import freeze

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute_force(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, own in held:
            damping = 75 + 25 * sum(own.values()) * count // total
            score = sum(
                times * math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * damping))
                for t, times in terms(text).items()
                if t in own
            )
            if score:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Random words, common and rare, with copies, long texts and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "Straße", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", "...", "a", "A-a_a", "x\x00y"]
    for size in (1, 5, 40, 40, 300, 5000):
        for _ in range(12):
            texts += [" ".join(rng.choices(words, weights, k=size)).replace("w7 ", "W7, ")] * rng.choice((1, 1, 3))
    return [*enumerate(texts), (None, "w1 w2")]


QUERIES = [(0, "w1 w2 w3"), (1, "W350; w350 é"), (2, None), (3, "never seen"), (4, " ".join(f"w{i}" for i in range(300))), (5, "a a a"), (6, "")]


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_matches_brute_force(spark, corpus, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)  # several blocks of queries
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", 1 << 14)  # several batches of documents
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t in corpus], "doc_id long, text string, score double, rank string").repartition(3)
    queries = spark.createDataFrame([(*q, 1) for q in [*QUERIES, QUERIES[0], (None, "w1")]], "item_id long, text string, id int")
    index = freeze(ranked_search.lexical_index(docs), "test_index")
    got = sorted(tuple(r) for r in ranked_search.ranked_search(index, queries, k).collect())
    assert got == brute_force(corpus, QUERIES, k)


def test_different_texts_of_one_query_are_searched_as_one(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    index = freeze(ranked_search.lexical_index(docs), "test_index")
    queries = spark.createDataFrame([(1, "w5 w9"), (1, "w30")], "item_id long, text string")
    assert sorted(tuple(r) for r in ranked_search.ranked_search(index, queries, 5).collect()) == brute_force(corpus, [(1, "w5 w9 w30")], 5)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, queries):
    index = freeze(ranked_search.lexical_index(spark.createDataFrame(docs, "doc_id long, text string")), "test_index")
    assert ranked_search.ranked_search(index, spark.createDataFrame(queries, "item_id long, text string")).collect() == []


def test_bounds_spare_most_documents_an_exact_score(spark, corpus, monkeypatch):
    """The sketch must do its work: few documents are scored exactly when one stands out."""
    index = ranked_search.lexical_index(spark.createDataFrame([(i, f"w{i} w{i + 1} common") for i in range(2000)], "doc_id long, text string"))
    batch = index.coalesce(1).toArrow().combine_chunks().to_batches()[0]
    asked = ranked_search.lexical_index(spark.createDataFrame([(1, "w700 w701")], "doc_id long, text string")).collect()
    queries = ranked_search.read_queries(asked)
    searcher = ranked_search.Searcher(queries, ranked_search.np.full(2, 6000), 2000, 6000, k=1)
    scored = []
    monkeypatch.setattr(searcher, "rescore", lambda parts, ids, doc, query: (scored.extend(doc), ranked_search.Searcher.rescore(searcher, parts, ids, doc, query)))
    searcher.add(batch)
    assert searcher.found[0, 0] == 700 and len(scored) < 20
