"""A table of text chunks that are tokenised once each and looked up by position afterwards.

Tokenisers that never merge across certain boundaries give a chunk between two
of them the same ids wherever it stands. Texts repeat their words, so a task
tokenises each distinct chunk once and joins the ids back in text order. The
table belongs to one task and is emptied when it is full, so memory is bounded
and a lost task simply starts a new one.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import chain

import numpy as np


class ChunkTable:
    """Token ids by chunk; ``encode`` turns a list of distinct chunks into a list of id lists."""

    def __init__(self, encode: Callable[[list], list[list[int]]], limit: int = 400_000) -> None:
        self._encode = encode
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._codes: dict[Hashable, int] = {}
        self._ids = np.zeros(1 << 16, np.int32)
        self._ends = np.zeros(1 << 14, np.int64)

    def _add(self, chunks: list) -> None:
        found = self._encode(chunks)
        first, start = len(self._codes), int(self._ends[len(self._codes)])
        ends = start + np.cumsum([len(ids) for ids in found])
        while len(self._ends) <= first + len(chunks):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ends[first + 1:first + 1 + len(chunks)] = ends
        self._ids[start:ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]) - start)
        self._codes.update(zip(chunks, range(first, first + len(chunks))))

    def lookup(self, texts: Sequence[Sequence[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as lists of chunks, one after the other, and where each text's ids begin."""
        if len(self._codes) > self._limit:
            self._clear()
        chunks = list(chain.from_iterable(texts))
        get = self._codes.get
        codes = np.fromiter((get(chunk, -1) for chunk in chunks), np.int64, len(chunks))
        missing = np.flatnonzero(codes < 0)
        if len(missing):
            self._add(list(dict.fromkeys(chunks[i] for i in missing)))
            codes[missing] = [self._codes[chunks[i]] for i in missing]
        starts, sizes = self._ends[codes], self._ends[codes + 1] - self._ends[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]
        per_text = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
        return ids, np.concatenate([[0], ends])[per_text]
