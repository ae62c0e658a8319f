"""Greedy word-piece lengths of whole texts.

Each word, with a leading space, is cut from the left into the longest pieces
of a vocabulary. Only their number is wanted, so no piece is built: every state
of the vocabulary's trie knows where matching goes on when the next byte does
not fit, and how many pieces have been completed by then. One sweep over a
word's bytes gives its count, whatever the word's length.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from cohortlab.llm.byte_pairs import Vocabulary
from cohortlab.llm.tables import Batches, map_batches, share_file, slices, with_column

CACHED_WORDS = 1_000_000


class PieceCounter:
    """The longest-match automaton of a set of pieces that holds every byte."""

    def __init__(self, pieces: list[bytes]):
        self.step: dict[int, int] = {}
        parents, labels, whole = [-1], [0], [False]
        for piece in pieces:
            state = 0
            for byte in piece:
                edge = state * 256 + byte
                if edge not in self.step:
                    self.step[edge] = len(parents)
                    parents.append(state)
                    labels.append(byte)
                    whole.append(False)
                state = self.step[edge]
            whole[state] = True
        depth = [0] * len(parents)
        for state in range(1, len(parents)):
            depth[state] = depth[parents[state]] + 1
        self.resume, self.popped = [0] * len(parents), [0] * len(parents)
        for state in sorted(range(1, len(parents)), key=depth.__getitem__):
            if whole[state]:
                self.popped[state] = 1
                continue
            at, popped = self.resume[parents[state]], self.popped[parents[state]]
            while (to := self.step.get(at * 256 + labels[state])) is None:
                popped += self.popped[at]
                at = self.resume[at]
            self.resume[state], self.popped[state] = to, popped

    def count(self, word: bytes) -> int:
        state = pieces = 0
        step, resume, popped = self.step, self.resume, self.popped
        for byte in word:
            while (to := step.get(state * 256 + byte)) is None:
                pieces += popped[state]
                state = resume[state]
            state = to
        while state:
            pieces += popped[state]
            state = resume[state]
        return pieces


_LOADED: dict[str, tuple[PieceCounter, dict[bytes, int]]] = {}


def _load(name: str) -> tuple[PieceCounter, dict[bytes, int]]:
    if name not in _LOADED:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _LOADED[name] = PieceCounter([bytes.fromhex(p) for p in json.load(file)]), {}
    return _LOADED[name]


def piece_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The documents with n_words and n_pieces of the whole text, both long.

    Words are separated by space and 0x09-0x0D. A null or blank text has none.
    Columns already called n_words or n_pieces are replaced."""
    docs = docs.drop("n_words", "n_pieces")
    with open(vocabulary_path, encoding="utf-8") as file:
        pieces = [piece.hex() for piece in Vocabulary(file.read()).ids]

    def write(path: str) -> None:
        with open(path, "w", encoding="utf-8") as out:
            json.dump(pieces, out)

    name = share_file(docs.sparkSession, "pieces", write)
    schema = with_column(docs, "n_words", "long").add("n_pieces", "long")

    def count(batches: Batches) -> Batches:
        automaton, known = _load(name)
        for batch in slices(batches, "text"):
            words = [(t.as_py() or "").encode().split() for t in batch.column("text")]
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in set().union(*words).difference(known):
                known[word] = automaton.count(b" " + word)
            yield pa.record_batch(
                [*batch.columns, pa.array([len(w) for w in words], pa.int64()),
                 pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())],
                [*batch.schema.names, "n_words", "n_pieces"])

    return map_batches(docs, count, schema)
