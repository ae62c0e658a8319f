"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes the documents that the last one kept and returns what it
keeps; run() writes every stage's rows to the shared working folder, so a lost
executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import byte_pairs, jobs, language, near_copies, overlap, pii
from cohortlab.llm.tables import ROW, free_name, materialize, numbered, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without letters. The
    others get the language that their text tells where lang is null.

    Without labelled documents there is no language to tell; the same are dropped."""
    model = language.fit_languages(docs.where(language.is_training()))
    if not model.languages:
        return docs.where(language.has_letters())
    own = F.struct(*[c for c in docs.columns if c != "text"]).alias("own")  # apart from the new columns
    judged = language.identify(docs.select(own, "text"), model).where(F.col("lang_pred") != language.UNDETERMINED)
    filled = F.col("own").withField("lang", F.coalesce("own.lang", "lang_pred")).alias("own")
    return judged.select(filled, "text").select("own.*", "text").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies;
    of repeated rows one stays, and rows without a doc_id are judged alike."""
    row = free_name(docs, ROW)
    rows = numbered(docs, row)
    judged = near_copies.judged(rows.select(F.col(row).alias(ROW), "doc_id", "text"))
    return rows.join(judged.where("kept").select(F.col(ROW).alias(row)), row, "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that benchmark passages make up to a twentieth or more."""
    return overlap.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return pii.mask(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text, and the text they decode to."""
    return byte_pairs.encode_and_decode(docs, jobs.vocabulary_path())


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("near_copies", keep_one_copy),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
