"""Operators that compare documents, pages and vectors, against brute force."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import near_copies, neighbours, overlap, repeats, warc
from cohortlab.llm.components import components

DOCS = "doc_id long, text string"


def words_of(draw, n, among=400):
    return [f"w{draw.randrange(among)}" for _ in range(n)]


def copies(seed):
    """Made-up texts: originals, edited and exact copies, very short and empty ones."""
    draw, rows = random.Random(seed), []
    for _ in range(12):
        text = words_of(draw, 60)
        for edits in (0, 0, 1, 2, 3, 6):
            other = list(text)
            for at in draw.sample(range(60), edits):
                other[at] = "new"
            rows.append(" ".join(other))
    rows += ["one two", "One  two", "three", None, "", " \n"]
    return list(enumerate(rows))


@pytest.mark.parametrize("leaf, block", [(1000, 1 << 21), (3, 200)])
def test_near_copies_equal_brute_force(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(near_copies, "LEAF", leaf)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rows, sets, head = copies(4), {}, {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        head[i] = i
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((head[i], head[j]))
                head = {k: a if h == b else h for k, h in head.items()}
    got = near_copies.near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), head[i], head[i] == i) for i in sets}


def test_near_copies_of_nothing(spark):
    assert near_copies.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(1, 60)] + [(100, 200), (200, 200)]
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 1) for i in range(2, 61)} | {(200, 100)}


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 3000)
    draw = random.Random(5)
    passage = words_of(draw, 90)
    texts = [" ".join(words_of(draw, draw.randrange(50)) + passage[a:a + n] + words_of(draw, 20))
             for a, n in ((0, 34), (3, 35), (3, 36), (7, 80), (0, 90), (50, 40)) for _ in range(3)]
    texts += [None, "", "same " * 36, texts[5]]
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "'old' AS n_words")
    for row in repeats.remove_repeats(docs).collect():
        w = split[row.doc_id]
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_benchmark_overlap_equals_brute_force(spark):
    draw = random.Random(6)
    make = lambda n: " ".join(draw.choice(["a", "b", "É", "é", "C", "c", "12"]) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate((0, 3, 4, 5, 12, 13, 14, 20, 60))] + [(77, None)]
    docs = [(i, make(draw.randrange(50))) for i in range(80)] + [(900, None), (901, "--")]
    docs += [(1000 + i, f"{docs[i][1]},{items[i % 9][1]}; x") for i in range(40)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = {}
    for i, text in items:
        w = cut(text)
        for k in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    found = overlap.benchmark_overlap(spark.createDataFrame(docs, DOCS),
                                      spark.createDataFrame(items, "item_id long, text string"))
    texts = dict(docs)
    for row in found.collect():
        w, hit, held = cut(texts[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(held))


def test_a_long_text_that_is_all_benchmark(spark):
    draw = random.Random(12)
    text = " ".join(words_of(draw, 100_000, among=5_000))
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    [row] = overlap.benchmark_overlap(spark.createDataFrame([(5, text)], DOCS), items).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (100_000, 100_000, ["1"])


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c/\r\n", None), (4, "d", ""),
             (5, "e", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r\n"), (6, "f", "é" * 9000), (7, "g", "\r\n")]
    path = str(tmp_path / "archives")
    warc.write_archives(warc.capture_records(
        spark.createDataFrame(pages, "page_id long, url string, html string"), "2017-03-01T00:00:00Z"), path)
    captures = warc.assemble_captures(warc.read_archives(spark, path))
    row = captures.where("capture_id LIKE '%:5>'").first()
    assert row.answer.block.endswith(pages[4][2].encode()) and len(row.requests) == len(row.metadata) == 1
    got = {r.page_id: tuple(r)[1:] for r in warc.capture_digests(captures).collect()}
    revisits = {1: 2, 3: 4}
    for page, _, html in pages:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[page] == (len(body), digest, "revisit" if page in revisits else "response",
                             revisits.get(page))


def test_archives_of_many_equal_pages_and_of_none(spark, tmp_path):
    pages = spark.range(1, 501).selectExpr("id AS page_id", "'u' AS url", "IF(id % 3 = 0, '', 'x') AS html",
                                           "'own' AS part", "'own' AS _sha1")
    for name, part in (("some", pages), ("none", pages.limit(0))):
        warc.write_archives(warc.capture_records(part, "2017-03-01T00:00:00Z"), f"{tmp_path}/{name}")
        found = warc.capture_digests(warc.assemble_captures(warc.read_archives(spark, f"{tmp_path}/{name}"))).collect()
        assert len(found) == part.count()
        response = lambda page: 500 if page % 3 else 498
        assert all(r.refers_to == (None if r.page_id == response(r.page_id) else response(r.page_id)) for r in found)


def test_nearest_vectors_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 20)
    draw = np.random.default_rng(9)
    vectors = {i: draw.standard_normal(8 if i % 2 else 5) for i in range(150)}
    docs = spark.createDataFrame([(i, v.tolist(), "own") for i, v in vectors.items()],
                                 "vec_id long, embedding array<double>, block string")
    found = neighbours.nearest(docs, "vec_id % 10 < 2", 100).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {
        (q, v) for q in vectors if q % 10 < 2 for v in vectors if v != q and v % 2 == q % 2}
    assert neighbours.nearest(docs.limit(0), "true").count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(7)
    vectors = draw.standard_normal((3000, 24))
    vectors[100:130] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                             "vec_id % 100 = 0").collect()
    near = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        near.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]))
    assert near[0] == list(range(100, 110)) and set(near) == set(range(0, 3000, 100))
    hits = 0
    for query, found in near.items():
        far = np.linalg.norm(vectors - vectors[query], axis=1)
        far[query] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), far))[:10].tolist()) & set(found))
    assert hits >= 0.95 * 10 * len(near)
