"""One job per operator over the warehouse tables: job(spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    alignment,
    byte_pairs,
    language,
    likelihood,
    near_copies,
    neighbours,
    overlap,
    packing,
    pii,
    repeats,
    warc,
    word_pieces,
)
from cohortlab.llm.tables import in_fold, read_table
from cohortlab.session import unique_work_path


#: The id behind every packed document.
END_OF_DOCUMENT = 1


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A file in the tokenizer folder: the byte-level vocabulary unless named."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = language.fit_languages(docs.where(language.is_training()))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (~language.is_training()).alias("held_out"),
                    "lang_pred", "score", "ambiguous"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.span_digests(pii.find_spans(
        read_table(spark, root, "documents").select("doc_id", "text")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and assemble the captures."""
    path = unique_work_path(spark, "archives")
    warc.write_archives(warc.capture_records(read_table(spark, root, "pages"),
                                             "2017-03-01T00:00:00Z"), path)
    return warc.capture_digests(warc.assemble_captures(
        warc.read_archives(spark, path, with_block=False)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return byte_pairs.encode_and_decode(docs, vocabulary_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return word_pieces.piece_counts(
        read_table(spark, root, "documents").select("doc_id", "text"),
        vocabulary_path()).drop("text")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that benchmark windows cover."""
    return overlap.benchmark_overlap(
        read_table(spark, root, "documents").select("doc_id", "text"),
        read_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        overlap.is_contaminated().alias("contaminated"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that the corpus repeats."""
    return repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(read_table(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document, learned from four fifths of them."""
    held_out = F.coalesce(in_fold("doc_id", 5, 1), F.lit(True))
    found = likelihood.text_likelihoods(read_table(spark, root, "documents"), ~held_out,
                                        vocabulary_path(name="word_bpe_49k.json"))
    return found.select("doc_id", held_out.alias("held_out"), *[c for c in found.columns if c != "doc_id"])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    pieces = packing.token_pieces(read_table(spark, root, "documents").select("doc_id", "text"),
                                  vocabulary_path(name="word_bpe_49k.json"), END_OF_DOCUMENT)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("tokens").alias("ids_crc32")))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    aligned = alignment.align_tokens(read_table(spark, root, "documents").select("doc_id", "text"),
                                     vocabulary_path(), vocabulary_path(name="piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_support(aligned.withColumn("groups_sha256", digest).drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
