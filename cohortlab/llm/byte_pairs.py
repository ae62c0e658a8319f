"""Byte-pair encoding and decoding of whole texts.

The ids equal those of the vocabulary file's own tokenizer; only characters
that Unicode added in its latest versions may be split from their neighbours
differently, as the splitting patterns know different versions. Frequent words are
compiled, with their ids, into a minimal acyclic automaton: words share
prefixes and suffixes, and the number of words passed over on the way to a
final state is the word's rank, which finds its ids. The automaton is one flat
file that Spark hands to the executors and workers memory-map. Words outside
it are merged pair by pair, as the vocabulary did.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import (
    Batches,
    map_batches,
    materialize,
    share_file,
    slices,
    with_column,
)

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words with at least this share of all words make the lexicon, so it holds at
#: most 1 / share of them.
LEXICON_SHARE = 1 / 500_000
CACHED_WORDS = 300_000
LONGEST_ENTRY = 64  #: bytes; longer words are merged wherever they occur


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    printable Latin-1 stands for itself, the other bytes follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Pieces, merge order and special tokens of a byte-level vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        symbols = byte_symbols()
        spell = lambda piece: bytes(symbols[c] for c in piece)
        self.ids = {spell(p): i for p, i in spec["model"]["vocab"].items()
                    if all(c in symbols for c in p)}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.specials:
            self.ids.pop(content.encode(), None)
        joined = ["".join(pair.split(" ") if isinstance(pair, str) else pair)
                  for pair in spec["model"]["merges"]]
        ranks = [self.ids[spell(piece)] for piece in joined]
        if ranks != sorted(ranks):
            raise ValueError("the ids do not follow the order of the merges")
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT.pattern, mergeable_ranks=self.ids,
                                          special_tokens={})
        self.pieces = {i: p for p, i in self.ids.items()}
        self.pieces |= {i: c.encode() for c, i in self.specials.items()}
        self.special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))
            + ")") if self.specials else None

    def merge(self, word: str) -> bytes:
        """The ids of a word that is no special token, as 32-bit values: of all
        pairs the one that the vocabulary merged first joins first."""
        return np.array(self.encoding.encode_ordinary(word), "<i4").tobytes()

    def words(self, text: str) -> list[str]:
        """A text cut before each space. That is where no pair can join, unless
        a word is loose. Special tokens stand alone."""
        if not any(content in text for content in self.specials) and "\0" not in text:
            return text.replace(" ", "\0 ").split("\0")
        return self.split(text)

    def split(self, text: str) -> list[str]:
        """A text cut wherever the pattern splits, for any text."""
        if self.special is None:
            return SPLIT.findall(text)
        return [word for part in self.special.split(text)
                for word in ([part] if part in self.specials else SPLIT.findall(part))]


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """The minimal acyclic automaton of the entries as one int32 array; each
    word's output is its ids as 32-bit values.

    Words are added in order; once a branch can no longer change, its states
    are merged with equal ones seen before, so suffixes are shared. An edge
    (state * 256 + byte) leads to a target and skips the words that sort
    before it; the skips along a word's path, plus the final states passed,
    add up to the word's rank."""
    register: dict[tuple, int] = {}
    edges_of: list[tuple] = []
    sizes: list[int] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(edges_of)
            edges_of.append(key)
            sizes.append(node[0] + sum(sizes[t] for _, t in node[1]))
        return register[key]

    path: list[list] = [[0, []]]
    last = b""
    words = sorted(entries)
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b),
                      min(len(last), len(word)))
        while len(path) - 1 > common:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path.extend([0, []] for _ in range(len(word) - common))
        path[-1][0] = 1
        last = word
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((last[len(path) - 1], settle(node)))
    root = settle(path[0])

    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(edges_of):
        passed = final
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(passed)
            passed += sizes[target]
    finals = [final for final, _ in edges_of]
    starts = np.cumsum([0, *(len(entries[w]) // 4 for w in words)])
    ids = np.frombuffer(b"".join(entries[w] for w in words), "<i4")
    parts = [np.asarray(p, dtype=np.int32) for p in (keys, targets, skips, finals, starts, ids)]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int32)


class Lexicon:
    """Looks words up in a compiled automaton, all words of a batch at a time."""

    def __init__(self, flat: np.ndarray):
        self.root = int(flat[0])
        cuts = 7 + np.cumsum([0, *flat[1:7]])
        self.keys, self.targets, self.skips, self.finals, self.starts, self.ids = (
            flat[a:b] for a, b in itertools.pairwise(cuts))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        found: list[bytes | None] = [None] * len(words)
        if not words or not len(self.keys):
            return found
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        at = np.flatnonzero(lengths)
        state = np.full(len(at), self.root, dtype=np.int32)
        rank = np.zeros(len(at), dtype=np.int32)
        depth = 0
        while len(at):
            keys = state * np.int32(256) + data[starts[at] + depth]
            edge = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[edge] == keys
            at, edge, rank = at[known], edge[known], rank[known]
            state, rank = self.targets[edge], rank + self.skips[edge]
            depth += 1
            ended = lengths[at] == depth
            for i, r, final in zip(at[ended].tolist(), rank[ended].tolist(),
                                   self.finals[state[ended]].tolist()):
                if final:
                    found[i] = self.ids[self.starts[r]:self.starts[r + 1]].tobytes()
            at, state, rank = at[~ended], state[~ended], rank[~ended]
        return found


def is_loose(word: str) -> bool:
    """Whether a space touches other white space or an end of the text here."""
    return word[-1:].isspace() or word[1:2].isspace() and word[0] == " " or not word


def frequent_words(docs: DataFrame, vocabulary_name: str, share: float) -> list[str]:
    """The words that make up at least a share of all texts.

    Such a word has that share in some part of the texts too, so each part only
    counts the words that are frequent in it. A word near the limit may be
    missed for it."""

    def count(batches: Batches) -> Batches:
        vocabulary = _load(vocabulary_name)[0]
        for batch in slices(batches, "text", 1 << 25):
            seen: Counter[str | None] = Counter()
            for text in batch.column("text"):
                seen.update(vocabulary.words(text.as_py() or ""))
            total = seen.total()
            top = {word: n for word, n in seen.items() if n >= share * total
                   and len(word.encode()) <= LONGEST_ENTRY and word not in vocabulary.specials
                   and not is_loose(word)} | {None: total}
            yield pa.record_batch([pa.array(top.keys(), pa.string()),
                                   pa.array(top.values(), pa.int64())], ["word", "n"])

    counts = materialize(map_batches(docs.select("text"), count, "word string, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.where("word IS NULL").select("n").first()
    rows = counts.where(F.col("word").isNotNull() & (F.col("n") >= share * (total[0] if total else 0)))
    return [row.word for row in rows.select("word").collect()]


_LOADED: dict[str, tuple] = {}


def _load(name: str) -> tuple:
    """The named shared file in this worker: a vocabulary (.json) or a lexicon."""
    if name not in _LOADED:
        path = SparkFiles.get(name)
        if name.startswith("vocabulary"):
            with open(path, encoding="utf-8") as file:
                _LOADED[name] = (Vocabulary(file.read()),)
        else:
            for old in [n for n in _LOADED if n.startswith("lexicon")]:
                del _LOADED[old]
            _LOADED[name] = (Lexicon(np.memmap(path, dtype=np.int32, mode="r")), {})
    return _LOADED[name]


_SHARED: dict[tuple[str, str], str] = {}


def _share_vocabulary(docs: DataFrame, path: str) -> tuple[str, str]:
    """The vocabulary's name for the tasks, one for each application and text."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    key = docs.sparkSession.sparkContext.applicationId, text

    def write(target: str) -> None:
        with open(target, "w", encoding="utf-8") as out:
            out.write(text)

    if key not in _SHARED:
        _SHARED[key] = share_file(docs.sparkSession, "vocabulary", write)
    return _SHARED[key], text


def _encoder(docs: DataFrame, vocabulary_path: str, lexicon_share: float) -> Callable[[Batches], Batches]:
    """The step that adds ids to batches, with a lexicon made from the documents."""
    name, text = _share_vocabulary(docs, vocabulary_path)
    vocabulary = Vocabulary(text)
    flat = compile_lexicon({word.encode(): vocabulary.merge(word)
                            for word in frequent_words(docs, name, lexicon_share)})
    lexicon_name = share_file(docs.sparkSession, "lexicon", lambda path: flat.tofile(path))

    def encode_batches(batches: Batches) -> Batches:
        vocabulary, (lexicon, known) = _load(name)[0], _load(lexicon_name)
        known.update({content: np.array([i], "<i4").tobytes() for content, i in vocabulary.specials.items()})
        for batch in slices(batches, "text", 1 << 20):
            texts = [vocabulary.words(text.as_py() or "") for text in batch.column("text")]
            new = [*set().union(*texts).difference(known)]
            known.update(zip(new, lexicon.find([word.encode() for word in new])))
            for word in new:
                if known[word] is None and not is_loose(word):
                    known[word] = vocabulary.merge(word)
            ids = []
            for text, words in zip(batch.column("text"), texts):
                parts = [*map(known.__getitem__, words)]
                if None in parts:  # loose words: the text may not be cut there
                    parts = [known.get(word) or vocabulary.merge(word)
                             for word in vocabulary.split(text.as_py() or "")]
                ids.append(b"".join(parts))
            if len(known) > CACHED_WORDS:  # the first ones stay, the frequent among them
                for word in new:
                    del known[word]
            offsets = np.cumsum([0, *(len(part) // 4 for part in ids)]).astype(np.int32)
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))],
                [*batch.schema.names, "ids"])

    return encode_batches


def _decoder(docs: DataFrame, vocabulary_path: str, column: str) -> Callable[[Batches], Batches]:
    """The step that adds the text of their ids to batches."""
    with open(vocabulary_path, encoding="utf-8") as file:
        pieces = Vocabulary(file.read()).pieces
    table = docs.sparkSession.sparkContext.broadcast(
        [pieces.get(i, b"") for i in range(max(pieces) + 1)] + [b""])

    def decode_batches(batches: Batches) -> Batches:
        spelled = pa.array(table.value, pa.binary())
        for batch in slices(batches, "ids", 1 << 20):
            ids = batch.column("ids").fill_null([])
            sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
            known = np.minimum(ids.flatten().to_numpy(zero_copy_only=False), len(spelled) - 1)
            parts = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32),
                                             spelled.take(pa.array(known)))
            texts = [text.decode("utf-8", "replace") for text in pc.binary_join(parts, b"").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())],
                                  [*batch.schema.names, column])

    return decode_batches


def encode(docs: DataFrame, vocabulary_path: str, lexicon_share: float = LEXICON_SHARE) -> DataFrame:
    """The documents with a column ids: the token ids of the whole text.

    A null text counts as empty and gives no ids. The strings of special tokens
    become their single id, as in the tokenizer itself. The lexicon holds the
    words of at least lexicon_share of the corpus; it changes the speed only. A
    column that is already named ids is replaced."""
    docs = docs.drop("ids")
    return map_batches(docs, _encoder(docs, vocabulary_path, lexicon_share),
                       with_column(docs, "ids", "array<int>"))


def decode(encoded: DataFrame, vocabulary_path: str, column: str = "decoded") -> DataFrame:
    """The encoded rows with the text that their ids spell, special tokens
    included. Bytes that are no UTF-8 become U+FFFD; null ids give an empty
    text, as do ids outside the vocabulary."""
    encoded = encoded.drop(column)
    return map_batches(encoded, _decoder(encoded, vocabulary_path, column),
                       with_column(encoded, column, "string"))


def encode_and_decode(docs: DataFrame, vocabulary_path: str,
                      lexicon_share: float = LEXICON_SHARE) -> DataFrame:
    """What decode(encode(docs)) gives, with both steps in the same Python
    workers: chained separately, they would hold twice as many at a time."""
    docs = docs.drop("ids", "decoded")
    encoder = _encoder(docs, vocabulary_path, lexicon_share)
    decoder = _decoder(docs, vocabulary_path, "decoded")
    schema = with_column(docs, "ids", "array<int>").add("decoded", "string")
    return map_batches(docs, lambda batches: decoder(encoder(batches)), schema)
