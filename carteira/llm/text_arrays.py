"""Whole columns of text as byte arrays: word positions and word hashes without a Python loop.

Functions that run inside Spark tasks read the text of an Arrow batch directly
from its buffer. A long batch is handled in slices of bounded size, so that the
temporary arrays stay small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that one slice holds at most, unless a single text is longer.
SLICE_BYTES = 2_000_000

# The white space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything that is neither an ASCII letter or digit nor part of a non-ASCII character.
NOT_ALPHANUMERIC = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Random words for tabulation hashing, by position in the word and byte; the seed is part of the hash.
_POSITIONS = 64
_TABLE = np.random.default_rng(20_240_607).integers(0, 2**64, size=_POSITIONS * 256, dtype=np.uint64)
_BLOCK = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Texts:
    """Some rows of a text column: ``data`` holds their bytes, row i in ``offsets[i]:offsets[i+1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """Words of a slice: byte ranges ``starts:ends``; row i has the words ``bounds[i]:bounds[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive rows of a string column in slices of about ``limit`` bytes; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def find_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Longest runs of bytes that are not ``separators``, never across two rows."""
    solid = ~separators[texts.data]
    begin, final = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    final[:-1] &= ~solid[1:]
    full = np.diff(texts.offsets) > 0
    first, last = texts.offsets[:-1][full], texts.offsets[1:][full] - 1
    begin[first], final[last] = solid[first], solid[last]
    starts = np.flatnonzero(begin)
    return Words(starts, np.flatnonzero(final) + 1, np.searchsorted(starts, texts.offsets))


def stems(texts: Texts, words: Words, length: int) -> Words:
    """The same words cut to their first ``length`` characters; shorter ones stay whole."""
    characters = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), np.full(length, len(texts.data)))
    cut = characters[np.searchsorted(characters, words.starts) + length]
    return Words(words.starts, np.minimum(words.ends, cut), words.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased; equal words have equal hashes in every task."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    begin = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
    letters = LOWER[texts.data[place + np.repeat(words.starts, lengths)]]
    values = _TABLE[(place % _POSITIONS) * 256 + letters]
    if lengths.max() > _POSITIONS:
        values = values * (_BLOCK * (place // _POSITIONS).astype(np.uint64) + np.uint64(1))
    return mix(np.add.reduceat(values, begin))
