"""Packing token sequences of documents into training sequences of fixed length.

Documents become token pieces no longer than a sequence. Which pieces share a
sequence depends on their lengths alone, so the plan is made from the number of
pieces of each length: a table that is bounded by the sequence length, whatever
the corpus holds. The best-two-fit rule fills a sequence with the longest
pieces that fit; then it puts two others in the place of the shortest one, if
they leave a smaller gap. Sequences that the rule would fill alike are planned
at once. Every piece then finds its place from its number among the pieces of
its length.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.byte_pairs import byte_symbols
from cohortlab.llm.tables import Batches, map_batches, materialize, slices, with_column

CAPACITY = 4096
CACHED_CHUNKS = 400_000
_WORD_END = "</w>"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokens(dict):
    """Token ids, as little-endian 32-bit values, of texts between two spaces,
    by a vocabulary file whose words end in a mark and whose ids follow the
    order of its merges. Found ids are kept for the first CACHED_CHUNKS texts.

    A space can stand for the mark, since no word holds one."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        symbols = byte_symbols()
        ids = {bytes(symbols[c] for c in piece.removesuffix(_WORD_END))
               + b" " * piece.endswith(_WORD_END): i for piece, i in spec["model"]["vocab"].items()}
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ids, special_tokens={})
        self.specials = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")

    def __missing__(self, chunk: str) -> bytes:
        word = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        pieces = [word] if word.isalpha() else _PIECES.findall(word)
        ids = np.array(self.encoding.encode_ordinary(" ".join([*pieces, ""])), "<u4").tobytes()
        if len(self) < CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; the string of a special token is its id."""
        if any(content in text for content in self.specials):
            return b"".join(self.specials.get(part) or self.encode(part) for part in self.special.split(text))
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every text, then end_id, in pieces of at most capacity.

    One row per piece with the document's columns but its text, and piece (from
    0), start (ids before it), length and tokens (little-endian 32-bit ids);
    columns that already have these names are replaced. All pieces of a
    document but the last are full. A null text counts as empty."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    names = ["piece", "start", "length", "tokens"]
    kept = [c for c in docs.columns if c not in ["text", *names]]

    def cut(batches: Batches) -> Batches:
        words = WordTokens(vocabulary.value)
        for batch in slices(batches, "text"):
            owners, pieces, tokens = [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                parts = range(0, len(ids), 4 * capacity)
                owners += [row] * len(parts)
                pieces += range(len(parts))
                tokens += [ids[at:at + 4 * capacity] for at in parts]
            numbers = np.array(pieces, dtype=np.int32)
            yield pa.record_batch(
                [*batch.select(kept).take(pa.array(owners, pa.int32())).columns, pa.array(numbers),
                 pa.array(numbers.astype(np.int64) * capacity),
                 pa.array([len(ids) // 4 for ids in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                [*kept, *names])

    schema = with_column(docs.select(kept), "piece", "int")
    for name, kind in zip(names[1:], ["long", "long", "binary"]):
        schema = schema.add(name, kind)
    return map_batches(docs.select(*kept, "text"), cut, schema)


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for counts[n] pieces of each length n from 1 to capacity.

    Columns: length, first, times, sequence, offset. The pieces of a length
    from number first on go in turn to times sequences, from the given one on,
    at the offset; when each has one, the next ones follow behind them."""
    left = np.array(counts, dtype=np.int64)
    used = np.zeros_like(left)
    lengths = np.arange(len(left))
    rows, sequence = [], 0
    while left.any():
        spare, gap, held = left.copy(), capacity, {}
        while len(fitting := np.flatnonzero(spare[:gap + 1])):
            longest = int(fitting[-1])
            held[longest] = min(int(spare[longest]), gap // longest)
            spare[longest] -= held[longest]
            gap -= longest * held[longest]
        shortest = min(held)
        room = gap + shortest
        if gap and room > 1:
            below = np.maximum.accumulate(np.where(spare > 0, lengths, 0))
            one = np.flatnonzero(spare[:room])
            other = below[room - one]
            other = np.where((other == one) & (spare[one] == 1), below[one - 1], other)
            total = np.where(other > 0, one + other, 0)
            if len(one) and total.max() > shortest:
                best = int(total.argmax())
                held[shortest] -= 1
                for n in (int(one[best]), int(other[best])):
                    held[n] = held.get(n, 0) + 1
        held = {n: k for n, k in held.items() if k}
        times = min(int(left[n]) // k for n, k in held.items())
        offset = 0
        for n, k in held.items():
            rows.append((n, used[n], times, sequence, offset))
            used[n] += times * k
            left[n] -= times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with sequence_id and offset: their place in one of as few
    sequences as best-two-fit needs. A sequence has no gaps before its end.

    The column length holds 1 to capacity in every row. Columns named
    sequence_id, offset, _task or _nth are replaced."""
    pieces = pieces.drop("sequence_id", "offset", "_task", "_nth")

    def number(batches: Batches) -> Batches:
        seen, task = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            sizes = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), dtype=np.int64)
            nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes - seen, sizes)
            seen += sizes
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(nth), task)), pa.array(nth)],
                                  [*batch.schema.names, "_task", "_nth"])

    rows = materialize(map_batches(pieces, number, with_column(pieces, "_task", "long").add("_nth", "long")),
                       "pieces")
    sizes = rows.groupBy("length", "_task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = plan_sequences(counts, capacity)
    before = sizes.select("length", "_task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_task")) - F.col("n")).alias("_before"))
    ranked = rows.join(before, ["length", "_task"]).select(
        *pieces.columns, (F.col("_nth") + F.col("_before")).alias("_nth"))
    starts = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Batches) -> Batches:
        for batch in batches:
            lengths, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_nth"))
            _, first, times, sequence, offset = plan[
                np.searchsorted(starts, lengths << 48 | nth, side="right") - 1].T
            behind, turn = np.divmod(nth - first, times)
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + behind * lengths)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return map_batches(ranked, place, with_column(pieces, "sequence_id", "long").add("offset", "long"))


def sequences(packed: DataFrame) -> DataFrame:
    """One row per packed sequence: sequence_id and tokens, the joined ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["tokens"])).alias("tokens"))
