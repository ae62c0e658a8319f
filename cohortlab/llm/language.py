"""Language identification with error-correcting output codes.

Every language has a codeword of bits; for each bit a binary classifier tells,
from the byte trigrams of a text, whether its language has the bit set. The
codeword with the smallest weighted loss wins, so one wrong bit is outvoted.
Trigram counts of all training texts are summed in Spark; the model is a table
of bounded size.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import Batches, in_fold, map_batches, slices, with_column
from cohortlab.llm.words import text_bytes

BUCKETS = 1 << 15
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
EVIDENCE = 200
#: Bytes of text taken at a time; the trigrams need some thirty times as much.
SLICE = 1 << 20
_LETTERS = r"\p{L}"


def _folded() -> np.ndarray:
    """Codes of the bytes: case folded, everything but letters one separator."""
    codes = np.zeros(256, dtype=np.uint32)
    codes[128:] = np.arange(128, 256)
    codes[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    codes[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return codes


_CODES = _folded()


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the trigrams of every row and the rows' offsets; the
    two bytes at a row's end start none."""
    data, cuts = text_bytes(column)
    codes = _CODES[data]
    found = codes[:-2] * np.uint32(0x9E3779B1)
    found ^= codes[1:-1] * np.uint32(0x85EBCA77)
    found ^= codes[2:] * np.uint32(0xC2B2AE3D)
    found = (found * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    keep = np.ones(len(found), dtype=bool)
    ends = cuts[1:]
    for back in (1, 2):
        at = ends - back
        keep[at[(at >= 0) & (at < len(found))]] = False
    return found[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(cuts, len(found))]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (rows of -1 and 1), and per bit the weight
    and the log odds of every trigram bucket."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    odds: np.ndarray


def codewords(n: int, length: int = 31) -> np.ndarray:
    """Codewords for n classes: every way to split up to five classes in two,
    else `length` repeatable random splits in which all classes differ."""
    if n <= 5:
        rows = [(1, *bits) for bits in itertools.product((1, -1), repeat=n - 1)][1:]
        return np.array(rows or [(1,) * n], dtype=np.float64).reshape(-1, n).T
    length = max(length, 8 * math.ceil(math.log2(n)))
    for seed in itertools.count():
        codes = np.random.default_rng(seed).choice([-1.0, 1.0], (n, length))
        if len(np.unique(codes, axis=0)) == n and (abs(codes.sum(axis=0)) < n).all():
            return codes


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all documents with a language (columns text and lang). Each
    language weighs the same, whatever its share of the documents."""

    def count(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", SLICE):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            found, cuts = trigrams(batch.column("text"))
            owner = np.repeat(np.arange(len(langs)), np.diff(cuts))
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(found[(langs == lang)[owner]], minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at),
                                   pa.array(total[at])], ["lang", "bucket", "n"])

    named = docs.where("lang IS NOT NULL").select("text", "lang")
    rows = (map_batches(named, count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.ones(1), np.zeros((1, BUCKETS), np.float32))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] = rows["n"]
    shares = (counts + 0.01) / (counts + 0.01).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.maximum((codes == sign).T @ shares, 1e-300) / np.maximum(
        (codes == sign).sum(axis=0), 1)[:, None]
    odds = np.log(side(1)) - np.log(side(-1)) if len(languages) > 1 else np.zeros((1, BUCKETS))
    spread = (shares.mean(axis=0) * abs(odds)).sum(axis=1)
    weights = spread / max(spread.sum(), 1e-12)
    return LanguageModel(languages, codes, weights, odds.astype(np.float32))


def _decode(model: LanguageModel, found: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per row the best codeword and the share of belief it gets."""
    counts = np.diff(cuts)
    margins = np.zeros((len(counts), len(model.weights)))
    full = counts > 0
    for bit, odds in enumerate(model.odds):
        margins[full, bit] = np.add.reduceat(odds[found], cuts[:-1][full]) if full.any() else 0
    evidence = np.minimum(counts, EVIDENCE) / np.maximum(counts, 1)
    margins *= evidence[:, None]
    losses = np.stack([np.logaddexp(0, -margins * code) @ model.weights for code in model.codes], axis=1)
    belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return losses.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with lang_pred, score (0 to 1) and ambiguous, judged by the
    whole text alone.

    Texts that are null or have no letter, and all texts if the model knows no
    language, are 'und' with score 0. ambiguous marks texts for which another
    codeword is nearly as close. Columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score", "ambiguous")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = with_column(docs, "lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def predict(batches: Batches) -> Batches:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in slices(batches, "text", SLICE):
            text = batch.column("text").fill_null("")
            best = np.full(len(text), len(model.languages))
            score = np.zeros(len(text))
            if model.languages:
                lettered = pc.match_substring_regex(text, _LETTERS).to_numpy(zero_copy_only=False)
                choice, belief = _decode(model, *trigrams(text))
                best[lettered], score[lettered] = choice[lettered], belief[lettered]
            yield pa.record_batch(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score),
                 pa.array((score > 0) & (score < AMBIGUOUS_BELOW))],
                [*batch.schema.names, "lang_pred", "score", "ambiguous"])

    return map_batches(docs, predict, schema)


def has_letters(text: str = "text") -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(_LETTERS), F.lit(False))


def is_training(doc_id: str = "doc_id") -> Column:
    """The three quarters of the documents that a model is fitted on."""
    return ~in_fold(doc_id, 4, 2)
