"""Stages of the corpus pipeline on rows that real tables rarely hold."""

import os
from collections import Counter

import corpus_pipeline
from cohortlab.llm import likelihood, near_copies, overlap
from cohortlab.llm.jobs import vocabulary_path

DOCS = "doc_id long, text string, lang string"


def test_unlabelled_documents_stay(spark):
    texts = ["the first text", "éa", "noch ein Text", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_repeated_rows_and_null_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(7, text("a")), (7, text("a")), (3, text("b")), (None, text("b")), (None, text("c")),
            (None, text("c")), (None, text("d")), (7, text("e")), (None, text("item"))]
    docs = spark.createDataFrame([(*row, None) for row in rows], DOCS)
    groups = near_copies.near_copies(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in groups) == Counter(
        [(7, 7, True), (7, 7, False), (3, 3, True), (None, 3, False), (None, None, True),
         (None, None, False), (None, None, True), (7, 7, True), (None, None, True)])
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    ids = lambda docs: Counter((r.doc_id, r.text[0]) for r in docs.collect())
    expected = Counter([(7, "a"), (3, "b"), (None, "c"), (None, "d"), (7, "e"), (None, "i")])
    assert ids(kept) == expected
    items = spark.createDataFrame([(1, text("item"))], "item_id long, text string")
    assert ids(overlap.remove_contaminated(kept, items)) == expected - Counter([(None, "i")])


def test_likelihoods_of_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (None, "b c d")], "doc_id long, text string")
    path = os.path.join(os.path.dirname(vocabulary_path()), "word_bpe_49k.json")
    found = likelihood.text_likelihoods(docs, docs["doc_id"] == 1, path).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter([(1, 3), (1, 3), (None, 2), (None, 4)])


def test_missing_languages_are_filled(spark):
    texts = {"en": "the thing with other words that", "de": "der schein und keit ungen auf"}
    rows = [(i, texts[lang], lang, "own") for i, lang in enumerate([*texts] * 30)]
    rows += [(900, texts["de"], None, "own"), (901, "12", "de", "own"), (902, texts["en"], "de", "own")]
    docs = spark.createDataFrame(rows, f"{DOCS}, score string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    found = {r.doc_id: (r.lang, r.score) for r in kept.collect()}
    assert kept.columns == docs.columns and len(found) == 62
    assert found[900] == ("de", "own") and found[902] == ("de", "own") and 901 not in found


def test_a_column_named_like_the_row_number_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "x"), (2, text, "y"), (3, "other words", "z")], "doc_id long, text string, _row string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert {(r.doc_id, r._row) for r in kept.collect()} == {(1, "x"), (3, "z")}
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [tuple(r) for r in overlap.remove_contaminated(kept, items).collect()] == [(3, "other words", "z")]


def test_all_stages_on_odd_rows(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (2, text("a")), (None, text("b")), (None, text("b")), (4, text("item")), (5, None),
            (6, "write to a@b.de"), (7, "..."), (7, text("c"))]
    docs = spark.createDataFrame([(*row, None, "own", i) for i, row in enumerate(rows)], f"{DOCS}, _text string, _row int")
    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for part, expected in ((docs, {(1, text("a")), (None, text("b")), (6, "write to [EMAIL]"), (7, text("c"))}),
                           (docs.limit(0), set())):
        part.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        found = corpus_pipeline.run(spark, str(tmp_path)).collect()
        assert {(r.doc_id, r.text) for r in found} == expected and len(found) == len(expected)
        assert all(r._text == "own" and rows[r._row][0] == r.doc_id and r.decoded == r.text for r in found)
