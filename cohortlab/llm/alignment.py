"""Aligning two tokenizations of the same text.

Both tokenizers cover the same bytes, so their tokens overlap. Every token
points to the farthest-right token of the other side that it overlaps; a token
that ends where that one ends has reached the end of its group. Doubling the
pointers leads every token to the last one of its group, all tokens of many
texts at a time. The same pointers are the links: each pair of overlapping
tokens is the pointer of exactly one of the two.

How well two ids belong together follows from the number of documents that
link them. Frequent pairs are few by definition and are broadcast; the others
are joined.
"""

from __future__ import annotations

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.byte_pairs import SPLIT, byte_symbols
from cohortlab.llm.tables import ROW, Batches, free_name, map_batches, materialize, numbered, slices, with_column

#: Pairs with at least this share of all documents' pairs are broadcast: at most 1 / share.
BROADCAST_SHARE = 1 / 200_000
_COUNTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
           "groups": "string", "pairs": "array<long>", "times": "array<int>"}


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two rows of tokens, given where each token ends.

    Both rows end at the same place. Returns the group number of every token of
    a and of b, and the links as places in a and in b. Every token of a has one
    link of its own; those of b follow that reach beyond their end."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = ends_a[over_b] == ends_b
    pointer = np.concatenate([over_a + n, np.where(last, np.arange(len(ends_b)) + n, over_b)])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    group = (np.cumsum(last) - 1)[pointer - n]
    reaching = np.flatnonzero(~last)
    return (group[:n], group[n:], np.concatenate([np.arange(n), over_b[reaching]]),
            np.concatenate([over_a, reaching]))


class TwoTokenizers:
    """A byte-level vocabulary (a) and a piece model (b) that read the same text."""

    def __init__(self, vocabulary: str, model: bytes):
        symbols = byte_symbols()
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        ids = {bytes(symbols[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
               if piece not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT.pattern, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled_a = [b""] * (max(ids.values()) + 1)
        for piece, i in ids.items():
            self.spelled_a[i] = piece
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.spelled_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
                          else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of a space and the text by both; none if the text is empty or
        if the ids of one spell something else."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        whole = b" " + text.encode()
        same = all(b"".join(map(spelled.__getitem__, ids)) == whole
                   for spelled, ids in ((self.spelled_a, a), (self.spelled_b, b)))
        return (a, b) if same else ([], [])


def _ids(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several texts and the n + 1 offsets of the texts in them."""
    return (np.fromiter(itertools.chain.from_iterable(parts), np.int64),
            np.cumsum([0, *map(len, parts)]))


def _strings(group_a: np.ndarray, group_b: np.ndarray, a: np.ndarray, b: np.ndarray,
             cuts: np.ndarray, names: pa.Array, n_ids: int) -> pa.Array:
    """Every text's groups as a1,a2|b1;a3|b2, the texts being cut at cuts."""
    ends_a, ends_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
    order = np.empty(len(a) + len(b), dtype=np.int64)
    order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + ends_a
    order[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 2 * (b + n_ids) + ends_b
    parts = pa.LargeListArray.from_arrays(cuts, names.take(pa.array(order)))
    return pc.utf8_rtrim(pc.binary_join(parts, "").cast(pa.string()), characters=";")


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """The documents with the alignment of their tokens by two tokenizers: a, a
    byte-level vocabulary file that reads a space and the text, and b, a piece
    model that adds the space itself. Special tokens in texts are plain text.

    Adds n_a, n_b, n_groups, n_links; groups, the ids of each group in order as
    a1,a2|b1;a3|b2,b3; and pairs with times, the distinct linked ids
    (a * 2^32 + b) and how often they are linked. Columns with these names are
    replaced. A text that is null, empty or changed by a tokenizer has none."""
    docs = docs.drop(*_COUNTS)
    with open(vocabulary_path, encoding="utf-8") as file, open(model_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))

    def step(batches: Batches) -> Batches:
        both = TwoTokenizers(*files.value)
        size_a, size_b = (np.fromiter(map(len, spelled), np.int64) for spelled in (both.spelled_a, both.spelled_b))
        names = pa.array([f"{i}{mark}" for n, marks in ((len(size_a), ",|"), (len(size_b), ",;"))
                          for i in range(n) for mark in marks])
        for batch in slices(batches, "text", 1 << 20):
            tokens = [both.tokens(text.as_py()) for text in batch.column("text")]
            (a, cuts_a), (b, cuts_b) = _ids([t[0] for t in tokens]), _ids([t[1] for t in tokens])
            group_a, group_b, link_a, link_b = align(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
            starts = np.concatenate([group_a, [group_a[-1] + 1 if len(a) else 0]])[cuts_a]
            owner = np.searchsorted(cuts_a, link_a, side="right") - 1
            links = np.stack([owner, a[link_a] << 32 | b[link_b]])
            order = np.lexsort(links[::-1])
            links = links[:, order]
            first = np.flatnonzero(np.any(np.diff(links, prepend=-1), axis=0))
            cuts = np.searchsorted(links[0][first], np.arange(len(tokens) + 1)).astype(np.int32)
            times = np.diff(first, append=links.shape[1]).astype(np.int32)
            yield pa.record_batch(
                [*batch.columns, pa.array(np.diff(cuts_a)), pa.array(np.diff(cuts_b)), pa.array(np.diff(starts)),
                 pa.array(np.bincount(owner, minlength=len(tokens))),
                 _strings(group_a, group_b, a, b, cuts_a + cuts_b, names, len(size_a)),
                 pa.ListArray.from_arrays(cuts, links[1][first]), pa.ListArray.from_arrays(cuts, times)],
                [*batch.schema.names, *_COUNTS])

    schema = with_column(docs, "n_a", "long")
    for name, kind in [*_COUNTS.items()][1:]:
        schema = schema.add(*with_column(docs.select(), name, kind).fields)
    return map_batches(docs, step, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids: n, the documents that link it, and best,
    whether no other pair with the same id of a has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_a))


def with_support(aligned: DataFrame, share: float = BROADCAST_SHARE) -> DataFrame:
    """The aligned documents with n_best, the links whose pair is the most
    frequent one of its id of a, and count_sum, the sum of the pairs' document
    counts over all links. The columns pairs and times are used up."""
    row = free_name(aligned, ROW)
    rows = numbered(aligned, row)
    counts = materialize(pair_counts(rows), "pair-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") >= share * total
    links = rows.select(row, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        row, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    near = links.join(F.broadcast(counts.where(frequent)), "pair", "left")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    known = near.where("n IS NOT NULL").groupBy(row).agg(*sums)
    others = (near.where("n IS NULL").select(row, "pair", "times").join(counts.where(~frequent), "pair")
              .groupBy(row).agg(*sums))
    support = known.unionByName(others).groupBy(row).agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (rows.drop("pairs", "times", "n_best", "count_sum").join(support, row, "left")
            .na.fill(0, ["n_best", "count_sum"]).drop(row))
