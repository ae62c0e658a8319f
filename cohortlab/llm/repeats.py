"""Removing passages that occur more than once in a corpus.

Every text is cut into reference blocks of 18 words, and every rolling 18-word
sequence is held against all of them. Two equal 35-word windows always share
such a block, whatever their offsets. Only windows around a hit are compared in
full, as 35-word sequences; overlapping repeated windows add up to the longest
repeats, which are removed.

Documents stay in chunks. A chunk asks "which of my sequences occur elsewhere?"
with its distinct hashes, packed and dealt out by hash range, and gets one bit
back for each. A passage in a third of all documents is thus one hash per
chunk, and no pair of its copies is ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.llm.words import grams, word_hashes
from cohortlab.session import ship_package

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
CHUNK_BYTES = 16 << 20
RANGE_BYTES = 20 << 20
#: Bytes of a hash that are sent: for blocks a wrong match only costs time.
BLOCK_BYTES, WINDOW_BYTES = 5, 8
_ASKED = "_chunk int, range int, keys binary, flags binary"
_ANSWER = "_chunk int, step int, range int, recurs binary"


class _Sequences:
    """The distinct word sequences of a chunk, in the order of their hashes."""

    def __init__(self, words: np.ndarray, cuts: np.ndarray, length: int, chosen: np.ndarray | None = None):
        ends = np.repeat(cuts[1:], np.diff(cuts))
        count = max(0, len(words) - length + 1)
        inside = np.arange(count) + length <= ends[:count]
        self.places = np.flatnonzero(inside if chosen is None else inside & chosen[:count])
        self.hashes, self.which, self.copies = np.unique(
            grams(words, length)[self.places], return_inverse=True, return_counts=True)
        self.total = len(words)

    def ask(self, chunk: int, ranges: int, width: int, starts: np.ndarray) -> pa.Table:
        """The hashes by range. Flags: 1 for a reference block, 2 for a sequence
        that the chunk itself holds twice."""
        flags = np.where(self.copies > 1, 2, 0).astype(np.uint8)
        flags[self.which[starts]] |= 1
        part = ((self.hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        packed = self.hashes.view(np.uint8).reshape(-1, 8)[:, :width]
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "_chunk": pa.array([chunk] * len(full), pa.int32()), "range": pa.array(full, pa.int32()),
            "keys": pa.array([packed[cuts[r]:cuts[r + 1]].tobytes() for r in full], pa.binary()),
            "flags": pa.array([flags[cuts[r]:cuts[r + 1]].tobytes() for r in full], pa.binary())})

    def recurring(self, answers: pa.Table, step: int) -> np.ndarray:
        """For each word, whether a sequence that starts there occurs elsewhere."""
        rows = sorted((r["range"], r["recurs"]) for r in answers.to_pylist() if r["step"] == step)
        bits = np.frombuffer(b"".join(b for _, b in rows), dtype=np.uint8).astype(bool)
        found = np.zeros(self.total, dtype=bool)
        if len(bits):
            found[self.places] = bits[self.which]
        return found


def _answer(asked: DataFrame, step: int, width: int) -> DataFrame:
    """Which of the asked sequences occur twice in the corpus, once of it as a
    reference block."""

    def compare(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint8).reshape(-1, width) for k in table["keys"]]
        wide = np.zeros((sum(map(len, keys)), 8), dtype=np.uint8)
        np.concatenate(keys, out=wide[:, :width])
        flags = np.frombuffer(b"".join(table["flags"].to_pylist()), dtype=np.uint8)
        _, which, copies = np.unique(wide.view(np.uint64).ravel(), return_inverse=True,
                                     return_counts=True)
        block, twice = np.zeros(len(copies), bool), copies > 1
        block[which[flags & 1 > 0]] = True
        twice[which[flags & 2 > 0]] = True
        recurs = (block & twice)[which].astype(np.uint8)
        cuts = np.cumsum([0, *map(len, keys)])
        return pa.table({
            "_chunk": table["_chunk"], "step": pa.array([step] * len(keys), pa.int32()),
            "range": table["range"],
            "recurs": pa.array([recurs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return asked.groupBy("range").applyInArrow(compare, _ANSWER)


def _near_hits(hits: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a recurring block."""
    total = np.concatenate([[0], np.cumsum(hits), np.full(BLOCK, hits.sum())])
    return total[BLOCK:BLOCK + len(hits)] > total[:len(hits)]


def _chunk_of(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    text = table["text"].cast(pa.large_string()).combine_chunks()
    text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
    return table["_chunk"][0].as_py(), *word_hashes(text)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages: text holds the kept words,
    joined by one space, n_words the words before and n_removed those removed.

    A word goes if a 35-word window covers it whose words also start at any
    other place, in the same text or another. All windows are judged on the
    input, so every copy goes. Words are separated by space and 0x09-0x0D and
    compared as they are. A null text becomes empty. Other columns stay;
    columns called n_words, n_removed or _chunk are replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "_chunk")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = size // CHUNK_BYTES + 1, size // RANGE_BYTES + 1
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    def ask_blocks(table: pa.Table) -> pa.Table:
        chunk, words, cuts = _chunk_of(table)
        blocks = _Sequences(words, cuts, BLOCK)
        place = blocks.places - np.repeat(cuts[:-1], np.diff(cuts))[blocks.places]
        return blocks.ask(chunk, ranges, BLOCK_BYTES, place % BLOCK == 0)

    def windows_of(words: np.ndarray, cuts: np.ndarray, answers: pa.Table) -> _Sequences:
        hits = _Sequences(words, cuts, BLOCK).recurring(answers, 1)
        return _Sequences(words, cuts, WINDOW, _near_hits(hits))

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, words, cuts = _chunk_of(table)
        windows = windows_of(words, cuts, answers)
        return windows.ask(chunk, ranges, WINDOW_BYTES, np.ones(len(windows.places), bool))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, words, cuts = _chunk_of(table)
        starts = windows_of(words, cuts, answers).recurring(answers, 2)
        sums = np.concatenate([np.zeros(WINDOW, np.int64), np.cumsum(starts)])
        covered = sums[WINDOW:] > sums[:-WINDOW]
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[cuts])
        texts = []
        for text, start, gone in zip(table["text"], cuts.tolist(), removed.tolist()):
            kept = (text.as_py() or "").encode().split()
            if gone:
                kept = [w for w, c in zip(kept, covered[start:start + len(kept)].tolist()) if not c]
            texts.append(b" ".join(kept).decode())
        table = table.set_column(table.column_names.index("text"), "text", pa.array(texts, pa.string()))
        return (table.drop_columns("_chunk").append_column("n_words", pa.array(np.diff(cuts), pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())))

    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_words long, n_removed long")])
    grouped = dealt.groupBy("_chunk")
    blocks = _answer(grouped.applyInArrow(ask_blocks, _ASKED), 1, BLOCK_BYTES)
    windows = _answer(grouped.cogroup(blocks.groupBy("_chunk")).applyInArrow(ask_windows, _ASKED),
                      2, WINDOW_BYTES)
    return grouped.cogroup(blocks.unionByName(windows).groupBy("_chunk")).applyInArrow(cut, schema)
