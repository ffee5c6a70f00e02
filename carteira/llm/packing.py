"""Packing documents into training sequences of a fixed length.

Only the lengths of the pieces matter to the packing, and there are no more
lengths than tokens in a sequence. So the plan is made from the number of
pieces of each length: a pattern of lengths that fills a sequence well is used
for as many sequences as the pieces allow. Each piece then finds its place from
its rank among the pieces of its length, in parallel.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.chunk_table import ChunkTable
from carteira.session import shared_dir

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TEXTS = 500
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_END = re.compile(r"(?<=\S)(?= )")
# Groups that share the pieces of one length, so that a very common length is ranked in parallel.
RANK_GROUPS = 256


def spaced_words(text: str) -> list:
    """The text cut before every space that follows a visible character.

    The split pattern never joins text across such a place. A part is given as a string when one space stands
    before it, and as a tuple with one string when not.
    """
    if _SPACE_AFTER_SPACE.search(text):
        first, *rest = _WORD_END.split(text)
        return [(first,), *[part[1:] for part in rest]]
    first, *rest = text.split(" ")
    return [(first,), *rest]


def tokenise(docs: DataFrame, ranks_file: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    ``ranks_file`` holds a byte-level vocabulary, one base64 token and its id per line, on a path that every
    executor can open. Each document ends with ``end_id``; a null text counts as empty. Only longer documents are
    cut: all pieces but the first are full. Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens``,
    the ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        table = ChunkTable(lambda words: [encoding.encode_ordinary(w[0] if isinstance(w, tuple) else " " + w)
                                          for w in words])
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(first, _TEXTS)
                ids, bounds = table.lookup([spaced_words(text or "") for text in part.column("text").to_pylist()])
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    whole = np.append(ids[a:b], end_id).astype("<u4")
                    cuts = [0, *range(len(whole) % capacity or capacity, len(whole) + 1, capacity)]
                    rows += [(doc_id, i, start, stop - start, whole[start:stop].tobytes())
                             for i, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:]))]
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, tokens binary")


def fill_sequence(counts: Mapping[int, int], lengths: list[int], capacity: int) -> list[int]:
    """The lengths that fill one sequence, best two fit.

    The longest piece that fits is taken until none does. Then, while it helps, the smallest piece is exchanged
    for the two pieces left over that together fill its place and the gap best.
    """
    left = Counter()

    def available(length: int) -> bool:
        return counts[length] > left[length]

    def longest(limit: int) -> int:
        at = bisect_right(lengths, limit) - 1
        while at >= 0 and not available(lengths[at]):
            at -= 1
        return lengths[at] if at >= 0 else 0

    chosen, gap = [], capacity
    while gap and (length := longest(gap)):
        chosen.append(length)
        left[length] += 1
        gap -= length
    while gap and len(chosen) > 1:
        smallest = chosen[-1]
        best, room = (smallest, 0, 0), gap + smallest
        for at in range(bisect_right(lengths, room - 1) - 1, -1, -1):
            first = lengths[at]
            if 2 * first <= best[0] or best[0] == room:
                break
            if available(first):
                left[first] += 1
                second = longest(min(first, room - first))
                left[first] -= 1
                if second and first + second > best[0]:
                    best = (first + second, first, second)
        if not best[1]:
            break
        chosen.pop()
        left[smallest] -= 1
        left.update(best[1:])
        chosen = sorted([*chosen, *best[1:]], reverse=True)
        gap = capacity - sum(chosen)
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces: those of ``length`` ranked from ``rank`` on go, one each, to the sequences from
    ``sequence`` on, at ``offset``. ``counts`` gives the number of pieces of each length."""
    counts = {length: n for length, n in counts.items() if n}
    ranks: Counter[int] = Counter()
    places, sequence = [], 0
    while counts:
        chosen = fill_sequence(counts, sorted(counts), capacity)
        times = min(counts[length] // uses for length, uses in Counter(chosen).items())
        offset = 0
        for length in chosen:
            places.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            counts[length] -= times
            offset += length
        counts = {length: n for length, n in counts.items() if n}
        sequence += times
    return pd.DataFrame(places, columns=["length", "rank", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence and a place in it: adds ``sequence_id`` and ``offset`` to ``pieces``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns are carried along.
    They are written once to the cluster's checkpoint folder, as their lengths are read twice. Sequences have no
    gaps except at their end. Equal pieces are told apart by doc_id and piece.
    """
    shared_dir(pieces.sparkSession)
    kept = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))).checkpoint()
    # At most one row per length and group, whatever the number of pieces.
    groups = kept.groupBy("length", "_group").count().toPandas().sort_values(["length", "_group"])
    groups["before"] = groups.groupby("length")["count"].cumsum() - groups["count"]
    plan = plan_sequences(groups.groupby("length")["count"].sum().to_dict(), capacity)
    plan = plan.sort_values(["length", "rank"], ignore_index=True)
    before = np.zeros((capacity + 1, RANK_GROUPS), np.int64)
    before[groups["length"], groups["_group"]] = groups["before"]
    starts = np.searchsorted(plan["length"], np.arange(capacity + 2))
    ranks, sequences, offsets = (plan[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = before[length, group] + number - 1
        at = np.empty(len(rank), np.int64)
        for value in np.unique(length):
            same = (length == value).to_numpy()
            own = ranks[starts[value]:starts[value + 1]]
            at[same] = starts[value] + np.searchsorted(own, rank[same], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - ranks[at], "offset": offsets[at]})

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    placed = kept.withColumn("_place", place("length", "_group", F.row_number().over(order)))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
