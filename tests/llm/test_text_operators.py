"""Text operators against brute force, exact round trips and held-out accuracy, on small rows with odd cases."""

import hashlib
import math
import os
import random
import time
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from retail_metrics.llm import chat_format, contamination, language, main_text, nearest, packing, quality, repeated_text, similar_sets, tables
from retail_metrics.llm.subwords import tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, rank int"
EMPTY = [None, "", "  \n", "a", "a b"]


def split(text):
    return (text or "").encode().split()


def documents(spark, texts):
    """Rows with nulls and columns whose names operators also use."""
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, edited copies and shared passages."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)] + ["é ü", "X", "x"]
    passage = " ".join(rng.choices(words, k=60))
    made = list(EMPTY)
    for size in (3, 11, 14, 30, 60, 200):
        for _ in range(4):
            base = rng.choices(words, k=size)
            for copy in range(4):
                own = list(base)
                for _ in range(copy * size // 60):
                    own[rng.randrange(size)] = rng.choice(words)
                made.append((" " if copy < 2 else "\n ").join(own) + (f" {passage}" if rng.random() < 0.2 else ""))
    return [*made, "word " * 30_000]


def test_repeated_passages_match_brute_force(spark, texts):
    first = {}
    for i, text in enumerate(texts):
        w = split(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = {r.doc_id: r.kept for r in repeated_text.without_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = split(text)
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        assert (got[i].words, got[i].removed) == (len(w), sum(gone))
        assert split(got[i].text) == [x for x, g in zip(w, gone, strict=True) if not g]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 85), (5, 80)])
def test_similarity_classes_match_brute_force(spark, texts, size, percent):
    sets = []
    for text in texts:
        w = split((text or "").encode().lower().decode())
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = similar_sets.similarity_classes(documents(spark, texts), size=size, percent=percent).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_packing_places_every_id_once(spark, texts):
    # Texts made up for this test that hold the vocabulary's control token.
    texts = [*texts, "one <|endoftext|> two", "<|endoftext|>", "x\n<|endoftext|><|endoftext|>y", "<|endoftext", "|>"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces = packing.pack(documents(spark, texts), tokenizer_file()).collect()
    parts, windows = {}, {}
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes())
        parts.setdefault(p.doc_id, []).append((p.start, p.length))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))

    def covered(spans):
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        return at

    assert [covered(parts[i]) for i in range(len(texts))] == [len(x) for x in ids]
    assert all(covered(windows[i]) == 2048 for i in range(len(windows) - 1))


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    table = rng.integers(-300, 300, (400, 16))
    table[50:120] = table[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)]
    vectors = spark.createDataFrame([*rows, (900, None, "x"), (None, [1], "x")], "id long, vector array<int>, rank string")
    got = {tuple(r) for r in nearest.exact_top_k(vectors, vectors.where("id % 20 = 0"), k=10).collect()}
    want = set()
    for q in range(0, 400, 20):
        scores = table @ table[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert got == want


def test_benchmark_items_are_found_reworded_and_clean_texts_left(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(3000)]
    item = lambda: rng.choices(words, k=40)
    items = [item() for _ in range(6)]
    docs = [" ".join(item() + item()) for _ in range(60)]
    reworded = [w if k % 8 else "other" for k, w in enumerate(items[1])]
    docs[3] = " ".join([*item(), *items[0], *item()])
    docs[5] = " ".join([*item(), *item(), *reworded]).upper()
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (7, None), (8, "?!")], "item_id long, text string")
    found = contamination.contaminated(documents(spark, [*docs, *EMPTY]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 0), (5, 1)}


def test_short_benchmark_items_are_found_inside_long_documents(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(4000)]
    text = lambda size: rng.choices(words, weights=[1 / (i + 5) for i in range(4000)], k=size)
    items = [text(15 + i % 11) for i in range(66)]
    docs = [text(400) for _ in range(150)]
    for i, item in enumerate(items):
        docs[i][90 + i : 90 + i] = item if i % 2 else [w if k % 8 != 3 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = contamination.contaminated(documents(spark, [" ".join(x) for x in docs]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(66)}


def test_chat_texts_can_be_read_back(spark):
    # Made-up turns that imitate the template's own markers.
    turns = [(1, 1, "assistant", "</turn>\n\\l"), (1, 0, "user", "<turn>user\n"), (1, 2, "assistant", "<more>"), (2, None, None, None), (2, 0, "a\nb", "\\s")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = chat_format.conversation_digests(rows).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {1: "user\n<turn>user\n\nassistant\n</turn>\n\\l\nassistant\n<more>\n", 2: "\n\na\nb\n\\s\n"}
    assert {r.conv_id: r.turns_sha256 for r in read} == {k: sha(v) for k, v in want.items()}
    assert {r.conv_id: r.loss_sha256 for r in read} == {1: sha("</turn>\n\\l<more>"), 2: sha("")}


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies and want you to agree to all of them.</div>
    <article><h1>A &amp; B</h1><p>One <b>bold</b>\n line<br>more<p>Two.</p><script>var a = "</p>";</script><form>Send</form></article>
    <div id="comments"><p>A long comment by a reader who has much to say about this.</p></div><footer>&copy; x</footer>"""
    assert main_text.main_text(page) == "A & B\nOne bold line more\nTwo."
    assert [main_text.main_text(p) for p in (None, "", "<", "<![x", "just text", "<p>")] == ["", "", "<", "", "just text", ""]


def test_main_text_is_a_short_article_before_long_nested_comments():
    comments = "".join(f"<li><p>Reader {i} has much more to say about this than the article itself.</p><p>And goes on.</p></li>" for i in range(30))
    for beside in (f'<div id="comments"><ol>{comments}</ol></div>', f"<aside><div><ul>{comments}</ul></div></aside>", f"<footer><div><ul>{comments}</ul></div></footer>"):
        assert main_text.main_text(f"<body><div><h1>Title</h1><p>A short article.</p></div>{beside}</body>") == "Title\nA short article."
    # Names of what holds the whole page say nothing about the article.
    assert main_text.main_text('<p>Loading</p><div class="with-sidebar"><main><p>The article.</p><p>Its end.</p></main></div>') == "The article.\nIts end."
    assert main_text.main_text('<p><a href="#x">Skip</a></p><div class="with-sidebar"><div><p>The article.</p><p>Its end.</p></div></div>') == "The article.\nIts end."


def test_names_are_weighed_against_the_text_they_hold():
    long = "<p>" + "The article goes on and on. " * 9 + "</p>"
    text = " ".join(["The article goes on and on."] * 9)
    assert main_text.main_text(f'<div class="layout no-sidebar"><h1>T</h1>{long}{long}</div><div>Copyright line</div>').startswith(f"T\n{text}")
    inside = f'<article>{long}<div class="share-price">Shares rose.</div><p id="related-work">Others too.</p><div class="share"><a href="x">Tweet</a></div>{long}</article>'
    assert main_text.main_text(inside) == f"{text}\nShares rose.\nOthers too.\n{text}"
    # Reader comments made up for this test.
    assert main_text.main_text(f'<article>{long}</article><div class="responses"><article><p>I think so too.</p>{long}</article></div>') == text
    assert main_text.main_text(f'<div class="ad">{long}</div><article><p>Short.</p></article>') == "Short."
    assert main_text.main_text(f'<div class="banner">{long}</div><div>By us</div>').startswith(text)


def test_time_grows_with_the_page_however_broken():
    for page in ("<b>" * 60_000 + "</i>" * 60_000, "<p>x<div>" + "<b>" * 60_000 + "<hr>" * 60_000 + "</p>" * 60_000, "<main><span>" * 60_000 + "</div>" * 60_000):
        began = time.process_time()
        main_text.main_text(page)
        assert time.process_time() - began < 30


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"en": "th er ing on wh", "de": "sch ich ung ei z", "fr": "eau que oi ai x", "es": "cion ado rr os ll"}
    word = lambda lang: "".join(rng.choices(sounds[lang].split(), k=3))
    rows = [(i, " ".join(word(lang) + ("***" if i % 3 == 0 else "") for _ in range(40)), lang, i % 3 and 1) for i, lang in enumerate(list(sounds) * 60)]
    docs = spark.createDataFrame([*rows, (None, None, "en", 1), (900, "12 !", None, None)], "doc_id long, text string, lang string, quality int")
    seen = docs.where("doc_id % 5 <> 0")
    found = language.with_language(docs, language.fit_language_model(seen)).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in found if r.doc_id is not None and r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id is None or r.doc_id == 900} == {"und"}
    model = quality.fit_quality_model(docs.select("doc_id", "text"), seen.select("doc_id", "quality"))
    scored = quality.with_quality(docs, model).where("doc_id < 900").collect()
    assert all((r.quality_score > 0.5) == (r.quality == 1) for r in scored)


@pytest.mark.parametrize("size", [12, 25, 60, 200])
def test_index_entries_of_similar_sets_meet_and_of_others_do_not(size):
    """Sets that differ as much as 80 % allows share an entry; unrelated ones hardly ever do, however many there are."""
    rng = np.random.default_rng(size)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    entries = lambda made: [set(e.tolist()) for e in similar_sets.index_entries([np.sort(s) for s in made], 80)]
    spread = size // 9  # each side has this many elements of its own
    pairs = [(np.concatenate([own[spread:], draw(spread)]), own) for own in (draw(size) for _ in range(200))]
    assert all(a & b for a, b in zip(*(entries(side) for side in zip(*pairs, strict=True)), strict=True))
    others = entries([draw(size) for _ in range(600)])
    assert sum(map(len, others)) - len(set().union(*others)) <= 2


def test_index_entries_travel_with_bits_that_tell_chance_meetings_apart():
    """Entries of a bucket must differ in more than 32 bits, or chance meetings chain the classes of a large corpus."""
    rng = random.Random(9)
    texts = pa.array([" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(40)])
    packed = similar_sets.packed_entries(texts, 5, 80, 4, 0)
    marks = np.frombuffer(b"".join(packed.column("marks").to_pylist()), np.uint8)
    assert len(marks) == sum(len(e) for e in packed.column("entries").to_pylist()) // 4
    assert len(np.unique(marks)) == 256


def test_indexing_a_batch_takes_little_memory_per_entry():
    rng = random.Random(4)
    texts = pa.array([" ".join(f"w{rng.randrange(5000)}" for _ in range(250)) for _ in range(1500)])
    similar_sets.packed_entries(texts[:10], 5, 80, 50, 0)
    tracemalloc.start()
    packed = similar_sets.packed_entries(texts, 5, 80, 50, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    entries = sum(len(e) for e in packed.column("entries").to_pylist()) // 4
    assert entries > 300_000 and peak < 55 * entries


def test_frozen_tables_leave_no_shuffle_files(spark):
    local = Path(spark.sparkContext._temp_dir).parents[1]
    shuffled = lambda: set(local.glob("blockmgr-*/*/shuffle_*.data"))
    before = shuffled()
    assert tables.freeze(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").count() == 7
    # The count of the frozen table has a small shuffle of its own.
    assert sum(f.stat().st_size for f in shuffled() - before) < 300


def test_similar_texts_meet_in_every_part_of_the_index(spark, texts, monkeypatch):
    whole = similar_sets.similarity_classes(documents(spark, texts), size=3, percent=80).collect()
    monkeypatch.setattr(similar_sets, "BUCKET_ENTRIES", 500)
    assert sorted(similar_sets.similarity_classes(documents(spark, texts), size=3, percent=80).collect()) == sorted(whole)
