"""Grouping spelling variants: rare words that are one letter from a frequent one.

Each word of the vocabulary generates the words that one deletion or one
replacement makes of it. Bloom filters, one for each word length, tell which of
them the vocabulary may hold; only these are shuffled, to an exact join that
removes what the filters let pass by mistake. An insertion is the deletion seen
from the longer word, and of two words that differ in one letter only the one
with the smaller letter looks for the other, so every pair is found once.

A filter is an array of 64-bit blocks and a word sets five bits of one block,
so a probe reads memory once. The tasks memory-map the filters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import Batches, map_batches, materialize, share_file, slices
from cohortlab.llm.words import mix

#: Most blocks of all filters, 8 bytes each. A larger vocabulary stays exact, but
#: sends more edits to the join.
MOST_BLOCKS = 1 << 25
LONGEST = 63  #: longer words share the last filter
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 2**64))


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word and n: the words of all texts that are long and frequent enough, and
    how often they occur. A word is a longest run of a-z and U+00C0 to U+00FF,
    A-Z counting as a-z. A null text has none."""
    word = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Batches) -> Batches:
        for batch in slices(batches, "text", 1 << 24):
            seen: Counter[str] = Counter()
            for text in batch.column("text"):
                seen.update(word.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.record_batch([pa.array(seen.keys(), pa.string()),
                                   pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = map_batches(docs.select("text"), count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Spelled:
    """Hashes of words, and of what an edit at any of their letters makes of them."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        starts = np.cumsum(self.lengths) - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.letters)) - starts[self.owner]
        powers = np.full(int(self.lengths.max(initial=0)) + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.place]
        self.value = mix(self.letters) * self.power
        sums = np.zeros(len(self.value) + 1, dtype=np.uint64)
        np.cumsum(self.value, out=sums[1:])
        self.before = sums[:-1] - sums[starts][self.owner]
        self.hashes = sums[starts + self.lengths] - sums[starts]

    def deleted(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters to delete, one of each run of equal ones, and the new hashes."""
        same = (np.diff(self.letters, prepend=np.uint64(0)) == 0) & (self.place > 0)
        at = np.flatnonzero(~same)
        after = self.hashes[self.owner[at]] - self.before[at] - self.value[at]
        return at, self.before[at] + after * _BACK

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters that sort before the given one, and the hashes with it in their place."""
        at = np.flatnonzero(self.letters < letter)
        new = mix(np.array([letter], dtype=np.uint64))
        return at, self.hashes[self.owner[at]] - self.value[at] + new * self.power[at]


class Filters:
    """Where the filter of each word length lies in one array of blocks."""

    def __init__(self, counts: dict[int, int]):
        """Two words to a block, or as many more as MOST_BLOCKS asks for."""
        share = min(1.0, MOST_BLOCKS / max(1, sum(counts.values())))
        self.sizes = np.zeros(LONGEST + 1, dtype=np.int64)
        for length, n in counts.items():
            self.sizes[length] = 1 << int(n * share / 2).bit_length()
        self.starts = np.cumsum(self.sizes) - self.sizes

    def block(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lengths = np.minimum(lengths, LONGEST)
        return self.starts[lengths] + ((hashes >> np.uint64(32)).astype(np.int64) & (self.sizes[lengths] - 1))

    @staticmethod
    def bits(hashes: np.ndarray) -> np.ndarray:
        bit = lambda shift: np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return bit(0) | bit(6) | bit(12) | bit(18) | bit(24)

    def holding(self, blocks: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the hashes that words of the given lengths may have."""
        at = np.flatnonzero(self.sizes[np.minimum(lengths, LONGEST)])
        mixed = mix(hashes[at])
        found, bits = blocks[self.block(mixed, lengths[at])], self.bits(mixed)
        return at[found & bits == bits]


def _build_filters(words: DataFrame) -> tuple[Filters, str, list[int]]:
    """The filters' layout, the shared file with their blocks, and all letters."""
    spark: SparkSession = words.sparkSession
    length = F.least(F.length("word"), F.lit(LONGEST))
    filters = Filters(dict(words.groupBy(length).count().collect()))

    def mark(batches: Batches) -> Batches:
        for batch in batches:
            spelled = Spelled(batch.column("word").to_pylist())
            mixed = mix(spelled.hashes)
            letters = np.unique(spelled.letters).astype(np.int64)  # travel as negative blocks
            yield pa.record_batch(
                [pa.array(np.concatenate([filters.block(mixed, spelled.lengths), -letters])),
                 pa.array(np.concatenate([filters.bits(mixed).view(np.int64), letters]))], ["block", "bits"])

    marks = (map_batches(words.select("word"), mark, "block long, bits long")
             .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    block, bits = (marks.column(c).to_numpy() for c in ("block", "bits"))
    flat = np.zeros(max(1, int(filters.sizes.sum())), dtype=np.int64)
    flat[block[block >= 0]] = bits[block >= 0]
    return filters, share_file(spark, "filters", lambda path: flat.tofile(path)), sorted(-block[block < 0])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two words that differ by exactly one
    inserted, deleted or replaced letter, once from each of them. The rows
    (word, n) hold no word twice."""
    filters, name, alphabet = _build_filters(words)

    def edits(words: list[str], blocks: np.ndarray) -> Iterator[tuple[int, str]]:
        spelled = Spelled(words)
        at, hashes = spelled.deleted()
        found = at[filters.holding(blocks, hashes, spelled.lengths[spelled.owner[at]] - 1)]
        for i, place in zip(spelled.owner[found].tolist(), spelled.place[found].tolist()):
            yield i, words[i][:place] + words[i][place + 1:]
        for letter in alphabet:
            at, hashes = spelled.replaced(letter)
            found = at[filters.holding(blocks, hashes, spelled.lengths[spelled.owner[at]])]
            for i, place in zip(spelled.owner[found].tolist(), spelled.place[found].tolist()):
                yield i, words[i][:place] + chr(letter) + words[i][place + 1:]

    def probe(batches: Batches) -> Batches:
        blocks = np.memmap(SparkFiles.get(name), dtype=np.uint64, mode="r")
        for batch in slices(batches, "word", 1 << 16):
            found = [*edits(batch.column("word").to_pylist(), blocks)]
            rows = batch.take(pa.array([i for i, _ in found], pa.int64()))
            yield pa.record_batch([*rows.columns, pa.array([edit for _, edit in found], pa.string())],
                                  ["word", "n", "near"])

    candidates = map_batches(words.select("word", "n"), probe, "word string, n long, near string")
    pairs = candidates.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ends = F.expr("""array(named_struct('word', word, 'n', n, 'near', near, 'near_n', near_n),
                           named_struct('word', near, 'n', near_n, 'near', word, 'near_n', n))""")
    return pairs.select(F.inline(ends))


def word_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with the frequent word that it may be a variant of.

    Takes word and n, no word twice. Adds n_near, the number of words one letter
    away; form, the most frequent of these (of equal ones the first in
    code-point order) if it is at least times as frequent as the word; form_n,
    how often that occurs; and root, where following the forms ends: the word
    itself if it has none."""
    words = materialize(words.select("word", "n"), "words")
    alone = words.selectExpr("word", "n", "CAST(NULL AS string) AS near", "CAST(NULL AS long) AS near_n")
    top = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    known = near_words(words).unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), top.alias("top"))
    frequent = -F.col("top.n") >= times * F.col("n")
    formed = materialize(known.select(
        "word", "n", "n_near", F.when(frequent, F.col("top.near")).alias("form"),
        F.when(frequent, -F.col("top.n")).alias("form_n")), "forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Where each word's steps (word, root) end. Every round doubles their reach;
    a form is many times as frequent as its word, so they are few."""
    while True:
        steps = materialize(steps, "roots")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
