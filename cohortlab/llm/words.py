"""Vectorised word and n-gram hashing of whole text columns.

Tasks receive Arrow batches. The bytes of a column are hashed in one sweep:
prefix sums of byte * base^position give each word's polynomial hash without a
loop over words, and a final mix spreads the bits. Equal words always get equal
hashes, in every task and on every machine. Long columns are cut into segments
at separators, so memory follows the segment, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _codes(lower: bool) -> np.ndarray:
    table = np.random.default_rng(20170301).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(_SPACES)] = False
_CODES = {lower: _codes(lower) for lower in (False, True)}
_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least n positions."""
    size = max(SEGMENT_BYTES + 1, 1 << max(0, n - 1).bit_length())
    if size not in _TABLES:
        if size > SEGMENT_BYTES + 1:  # a single word longer than a segment
            return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        _TABLES[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    return _TABLES[size]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; a
    null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _segments(data: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of the data of about SEGMENT_BYTES that end at a row's end or
    at a separator."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        if end < len(data):
            row = int(cuts[np.searchsorted(cuts, end, side="right") - 1])
            if row > start:
                end = row
            else:
                while end < len(data) and end not in cuts and IS_WORD[data[end]]:
                    ahead = data[end:end + SEGMENT_BYTES]
                    stop = np.flatnonzero(~IS_WORD[ahead])
                    end += int(stop[0]) if len(stop) else len(ahead)
                end = min(end, int(cuts[np.searchsorted(cuts, start, side="right")]))
        yield start, end
        start = end


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every row in order, and the n + 1 offsets
    of the rows in them. Words are separated by space and 0x09-0x0D; with
    lower, A-Z count as a-z."""
    data, cuts = text_bytes(column)
    codes = _CODES[lower]
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, end in _segments(data, cuts):
        part = data[start:end]
        inside = np.concatenate([[False], IS_WORD[part], [False]])
        row_starts = cuts[(cuts > start) & (cuts < end)] - start
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        first[row_starts] = inside[row_starts + 1]
        last[row_starts] = inside[row_starts]
        a, b = np.flatnonzero(first[:-1]), np.flatnonzero(last)
        power, inverse = _tables(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * power[:len(part)], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * inverse[a]))
        places.append(a + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), cuts)


def grams(words: np.ndarray, n: int, base: int = _BASE) -> np.ndarray:
    """Hashes of the n-word sequences that start at each word of one text; the
    last n - 1 words start none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total *= np.uint64(base)
        total += words[i:i + count]
    return mix(total)
