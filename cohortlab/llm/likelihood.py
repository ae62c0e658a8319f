"""Probability of whole texts under a subword lattice.

A word can be cut into pieces of a public vocabulary in many ways. The model
gives each piece a probability and sums over all ways: a forward recursion in
log space walks a word's bytes once and returns its marginal probability. A
text is its words and one end, drawn one after another.

The vocabulary's own order gives the first piece scores. They are then fitted
to all training texts: each distinct word's expected pieces, weighted by its
count, are summed in Spark. The pieces themselves are never changed.

A word is scored once, however often it occurs. Frequent words, of which there
can only be a bounded number, are looked up in the tasks that read the texts;
all others are joined, and none of them is frequent enough to be a hot key.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.byte_pairs import byte_symbols
from cohortlab.llm.tables import ROW, Batches, map_batches, materialize, slices

#: Words with at least this share of all tokens are looked up, so there are at
#: most 1 / share of them.
FREQUENT_SHARE = 1 / 500_000
PASSES = 2
WORD_END = "</w>"
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class Lattice:
    """The pieces of a vocabulary whose word-final pieces carry a mark, as a
    trie that many words walk at a time."""

    def __init__(self, text: str):
        spec = json.loads(text)
        symbols, special = byte_symbols(), {t["content"] for t in spec["added_tokens"]}
        steps: dict[int, int] = {}
        inner, final = [-1], [-1]
        pieces = [p for p in sorted(spec["model"]["vocab"], key=spec["model"]["vocab"].get)
                  if p not in special]
        for number, piece in enumerate(pieces):
            state = 0
            for char in piece.removesuffix(WORD_END):
                edge = state * 256 + symbols[char]
                if edge not in steps:
                    steps[edge] = len(inner)
                    inner.append(-1)
                    final.append(-1)
                state = steps[edge]
            (final if piece.endswith(WORD_END) else inner)[state] = number
        self.edges = np.array(sorted(steps), dtype=np.int64)
        self.targets = np.array([steps[e] for e in self.edges.tolist()], dtype=np.int64)
        self.inner, self.final = np.array(inner), np.array(final)
        self.size = len(pieces)

    def first_scores(self) -> np.ndarray:
        """Log probabilities that fall with a piece's rank; the end comes last."""
        weights = 1 / np.arange(1, self.size + 2)
        return np.log(weights / weights.sum())

    def _arcs(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces that fit words of one length: start, end, rows, pieces."""
        count, length = words.shape
        for start in range(length):
            rows, state = np.arange(count), np.zeros(count, dtype=np.int64)
            for end in range(start + 1, length + 1):
                key = state * 256 + words[rows, end - 1]
                edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                fits = self.edges[edge] == key
                rows, state = rows[fits], self.targets[edge[fits]]
                if not len(rows):
                    break
                pieces = (self.final if end == length else self.inner)[state]
                some = pieces >= 0
                yield start, end, rows[some], pieces[some]

    def score(self, words: list[bytes], scores: np.ndarray,
              weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word and, with weights, the expected number
        of times that the weighted words use each piece."""
        total, used = np.zeros(len(words)), np.zeros(self.size + 1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        for group in np.split(order, cuts[1:]):
            for at in np.split(group, range(20_000, len(group), 20_000)):
                length = int(lengths[at[0]]) if len(at) else 0
                if not length:
                    continue
                matrix = np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(-1, length)
                forward = np.full((length + 1, len(at)), -np.inf)
                forward[0] = 0
                arcs = []
                for arc in self._arcs(matrix):
                    start, end, rows, pieces = arc
                    forward[end, rows] = np.logaddexp(forward[end, rows],
                                                      forward[start, rows] + scores[pieces])
                    if weights is not None:
                        arcs.append(arc)
                total[at] = forward[length]
                if weights is None:
                    continue
                backward = np.full_like(forward, -np.inf)
                backward[length] = 0
                for start, end, rows, pieces in reversed(arcs):
                    onward = scores[pieces] + backward[end, rows]
                    backward[start, rows] = np.logaddexp(backward[start, rows], onward)
                    share = np.exp(forward[start, rows] + onward - forward[length, rows])
                    used += np.bincount(pieces, share * weights[at][rows], minlength=len(used))
        return total, used


def _word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word with its count in training texts and in all texts."""

    def count(batches: Batches) -> Batches:
        for batch in slices(batches, "text", 1 << 25):
            seen = Counter(), Counter()
            for text, training in zip(batch.column("text"), batch.column("training")):
                seen[bool(training.as_py())].update((text.as_py() or "").encode().translate(_FOLD).split())
            for words, trained in zip(seen, (0, 1)):
                n = np.fromiter(words.values(), np.int64, len(words))
                yield pa.record_batch([pa.array(words.keys(), pa.binary()), pa.array(n * trained),
                                       pa.array(n)], ["word", "n_training", "n_all"])

    return (map_batches(docs, count, "word binary, n_training long, n_all long").groupBy("word")
            .agg(F.sum("n_training").alias("n_training"), F.sum("n_all").alias("n_all")))


def _fit(words: DataFrame, texts: int, lattice, size: int, scores: np.ndarray) -> np.ndarray:
    """Piece scores after PASSES rounds of expected counts over all words."""
    for _ in range(PASSES):
        shared = words.sparkSession.sparkContext.broadcast(scores)

        def expect(batches: Batches, shared=shared) -> Batches:
            used = np.zeros(size + 1)
            for batch in batches:
                used += lattice.value.score(batch.column("word").to_pylist(), shared.value,
                                            batch.column("n_training").to_numpy())[1]
            some = np.flatnonzero(used)
            yield pa.record_batch([pa.array(some), pa.array(used[some])], ["piece", "used"])

        rows = (map_batches(words.where("n_training > 0").select("word", "n_training"), expect,
                            "piece long, used double").groupBy("piece").agg(F.sum("used")).collect())
        used = np.full(size + 1, 0.01)
        for piece, n in rows:
            used[piece] += n
        used[size] += texts
        scores = np.log(used / used.sum())
    return scores


def text_likelihoods(docs: DataFrame, training: Column, vocabulary_path: str) -> DataFrame:
    """Per document (doc_id, text): score, the log10 probability of the text
    under the lattice model, and base_score, that under smoothed word counts.

    Both learn from the rows for which training holds. n_tokens counts the words
    and the end, n_known those seen in training, train_tokens all that were.
    A-Z count as a-z; words are separated by space and 0x09-0x0D. A null text is
    empty: its end alone is scored. Every row is scored by itself, also if its
    doc_id is null or repeated."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    with open(vocabulary_path, encoding="utf-8") as file:
        model = Lattice(file.read())
    lattice = spark.sparkContext.broadcast(model)
    counts = materialize(_word_counts(docs), "word-counts")
    texts = docs.where("training").count()
    seen, distinct, total = counts.agg(
        F.coalesce(F.sum("n_training"), F.lit(0)), F.count_if(F.col("n_training") > 0),
        F.coalesce(F.sum("n_all"), F.lit(0))).first()
    tokens, kinds = seen + texts, distinct + (texts > 0)
    below = tokens + 0.5 * (kinds + 1)
    scores = _fit(counts, texts, lattice, model.size, model.first_scores())
    shared = spark.sparkContext.broadcast(scores)

    def score_words(batches: Batches) -> Batches:
        for batch in batches:
            found = lattice.value.score(batch.column("word").to_pylist(), shared.value)[0]
            yield pa.record_batch([*batch.columns, pa.array(found / math.log(10))],
                                  [*batch.schema.names, "score"])

    scored = materialize(map_batches(counts, score_words, "word binary, n_training long, n_all long, "
                                     "score double").select(
        "word", "n_all", (F.col("n_training") > 0).cast("long").alias("known"), "score",
        F.log10((F.col("n_training") + 0.5) / below).alias("base_score")), "word-scores")
    often = F.col("n_all") >= FREQUENT_SHARE * total
    table = spark.sparkContext.broadcast(
        {bytes(r.word): (r.known, r.base_score, r.score) for r in scored.where(often).collect()})
    end = int(texts > 0), math.log10((texts + 0.5) / below), float(scores[-1]) / math.log(10)

    def sum_texts(batches: Batches) -> Batches:
        """A row with the sums over a text's frequent words, under a key that is
        no word, and a row for each other word."""
        frequent = table.value
        for batch in slices(batches, "text"):
            ids, words, times, sums = [], [], [], []
            for row, doc_id, text in zip(batch.column(ROW).to_pylist(), batch.column("doc_id").to_pylist(),
                                         batch.column("text")):
                bag = Counter((text.as_py() or "").encode().translate(_FOLD).split())
                known, base, score = end
                rare = []
                for word, n in bag.items():
                    if (found := frequent.get(word)) is None:
                        rare.append(word)
                    else:
                        known, base, score = (known + n * found[0], base + n * found[1],
                                              score + n * found[2])
                ids.extend([row] * (len(rare) + 1))
                words.append(b" %d" % row)
                words.extend(rare)
                times.append(0)
                times.extend(map(bag.__getitem__, rare))
                sums.append((doc_id, bag.total() + 1, known, base, score))
                sums.extend([(None,) * 5] * len(rare))
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int64()),
                 *[pa.array(c, t) for c, t in zip(zip(*sums), (pa.int64(), pa.int64(), pa.int64(),
                                                              pa.float64(), pa.float64()))]],
                [ROW, "word", "n", "doc_id", "n_tokens", "n_known", "base", "own"])

    parts = map_batches(docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", "text"), sum_texts,
                        f"{ROW} long, word binary, n long, doc_id long, n_tokens long, n_known long, "
                        "base double, own double")
    joined = parts.join(scored.where(~often).drop("n_all"), "word", "left")
    both = lambda own, column: F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(F.col("n") * F.col(column), F.lit(0)))
    return joined.groupBy(ROW).agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), both("n_known", "known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        both("base", "base_score").alias("base_score"), both("own", "score").alias("score")).drop(ROW)
