"""Fingerprints of texts from modular prefix hashes.

A text's characters are the coefficients of a polynomial. Its sums up to every position are kept, modulo a prime, so
the hash of any span is the difference of two of them, shifted back to position 0. Equal spans have equal hashes
wherever they stand, which answers whether two spans are equal in constant time and finds how far two texts agree by
binary search.

A fingerprint holds the smallest hashes among all spans of a fixed length. Two fingerprints tell which share of
their texts is the same, without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carteira.llm.text_arrays import mix

# Two polynomials modulo this prime make one hash of 62 bits. Their bases are arbitrary, and part of every fingerprint.
PRIME = (1 << 31) - 1
BASES = (1_210_632_947, 894_120_463)

# Characters of a span, spans that a fingerprint keeps, and hexadecimal digits of each.
SPAN, KEPT, DIGITS = 16, 64, 10

# Characters that are hashed together, unless a single row has more.
SLICE_CHARACTERS = 500_000

_P, _SHIFT = np.uint64(PRIME), np.uint64(31)


def _reduce(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime, which is one less than a power of two."""
    values = (values & _P) + (values >> _SHIFT)
    values = (values & _P) + (values >> _SHIFT)
    return np.where(values >= _P, values - _P, values)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, by doubling."""
    powers, step = np.ones(1, np.uint64), base
    while len(powers) < size:
        powers = np.concatenate([powers, _reduce(powers * np.uint64(step))])
        step = step * step % PRIME
    return powers


class PrefixHashes:
    """Prefix hashes of a sequence of characters, given as code points."""

    def __init__(self, characters: np.ndarray) -> None:
        size = 1 << max(10, len(characters).bit_length())
        # A character never counts as zero, so that spans of different lengths differ.
        values = characters.astype(np.uint64) + np.uint64(1)
        self._sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduce(values * _powers(b, size)[:len(values)]))])
                      for b in BASES]
        self._back = [_powers(pow(b, -1, PRIME), size) for b in BASES]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of every span ``starts[i]:ends[i]``, equal for equal spans of any text."""
        first, second = (_reduce(_reduce(sums[ends] - sums[starts]) * back[starts]) for sums, back in zip(self._sums, self._back))
        return first << _SHIFT | second

    def common_extensions(self, first: np.ndarray, second: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """How many characters from ``first[i]`` and from ``second[i]`` on are equal, at most ``limits[i]``."""
        low, high = np.zeros_like(limits), limits.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.spans(first, first + middle) == self.spans(second, second + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def smallest(hashes: np.ndarray, count: int = KEPT) -> np.ndarray:
    """The ``count`` smallest distinct values, in order; all where there are fewer."""
    if len(hashes) > 16 * count:
        # Hashes spread evenly: a low bound leaves few to sort, unless the text repeats itself.
        few = np.unique(hashes[hashes < np.uint64(8 * count * ((1 << 64) // len(hashes)))])
        if len(few) >= count:
            return few[:count]
    return np.unique(hashes)[:count]


def fingerprints(hashes: PrefixHashes, bounds: np.ndarray) -> list[str]:
    """The fingerprint of every text ``bounds[i]:bounds[i+1]``. The first spans of a text are shorter, so a short
    text has as many spans as characters."""
    ends = np.arange(bounds[0] + 1, bounds[-1] + 1)
    starts = np.maximum(np.repeat(bounds[:-1], np.diff(bounds)), ends - SPAN)
    values, found = mix(hashes.spans(starts, ends)), []
    for start, end in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0]):
        kept = smallest(values[start:end]).astype(">u8").view(np.uint8).reshape(-1, 8)
        found.append(kept[:, :DIGITS // 2].tobytes().hex())
    return found


def likeness(first: str, second: str) -> float:
    """The share of two texts that is the same, from 0 to 1, as their fingerprints tell it.

    It is twice the common spans over the spans of both, estimated from the smallest ones. Two empty texts are the
    same; an empty one shares nothing with another.
    """
    if first == second:
        return 1.0
    a, b = ({text[i:i + DIGITS] for i in range(0, len(text), DIGITS)} for text in (first, second))
    union = sorted(a | b)[:KEPT]
    common = sum(span in a and span in b for span in union)
    return 2 * common / (len(union) + common)


def _row_slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive rows with about ``SLICE_CHARACTERS`` characters in all, at least one row."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_CHARACTERS, side="right")))
        yield row, stop
        row = stop


def _compare_slice(texts: list[list[str]]) -> tuple[list[list[str]], list[list[float]], list[np.ndarray]]:
    """Per column of ``texts`` its fingerprints; per column but the first, likeness and common start with the first."""
    distinct = {text: i for i, text in enumerate(dict.fromkeys(text for column in texts for text in column))}
    sizes = np.array([len(text) for text in distinct])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    hashes = PrefixHashes(np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32))
    names = fingerprints(hashes, bounds)
    places = [np.array([distinct[text] for text in column]) for column in texts]
    likes = [[likeness(names[a], names[b]) for a, b in zip(places[0], other)] for other in places[1:]]
    starts = [hashes.common_extensions(bounds[places[0]], bounds[other], np.minimum(sizes[places[0]], sizes[other]))
              for other in places[1:]]
    return [[names[i] for i in place] for place in places], likes, starts


def compare_texts(rows: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Fingerprint the texts of ``rows`` and compare each with the ``others`` of its row.

    All columns but the texts are kept, and for every text column c there is ``c_fingerprint``. For every other
    column there are also ``c_likeness``, the likeness of its fingerprint to that of ``text`` (see :func:`likeness`),
    and ``c_same_start``, the number of characters that both texts share from their start. New columns replace old
    ones of the same name. A null counts as empty, whose fingerprint is empty. Every row gives one row, repeated ones
    too. A text that occurs several times among neighbouring rows is hashed once.
    """
    columns = [text, *others]
    added = [(f"{c}_fingerprint", T.StringType()) for c in columns]
    added += [(f"{c}_likeness", T.DoubleType()) for c in others] + [(f"{c}_same_start", T.LongType()) for c in others]
    kept = [f for f in rows.schema.fields if f.name not in columns and f.name not in dict(added)]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in added])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            arrays = [batch.column(c).fill_null("") for c in columns]
            sizes = sum(np.array([len(t) for t in a.to_pylist()]) for a in arrays)
            for start, stop in _row_slices(sizes):
                names, likes, starts = _compare_slice([a.slice(start, stop - start).to_pylist() for a in arrays])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name).slice(start, stop - start) for f in kept]
                    + [pa.array(n, pa.string()) for n in names] + [pa.array(v, pa.float64()) for v in likes]
                    + [pa.array(v, pa.int64()) for v in starts], schema.names)

    return rows.select(*(f.name for f in kept), *columns).mapInArrow(compare, schema)
