"""An interpolated, modified Kneser-Ney bigram model, counted by Spark and memory-mapped by its workers.

Words are known by 64-bit hashes. Each task counts its own word pairs; a
shuffle by the first word brings the counts of a pair together, and one by the
second word counts in how many different places a word occurs. The counts are
stored as sorted hash arrays in the cluster's shared folder. To score texts,
every worker maps these files into memory and looks pairs up by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carteira.llm.shared_arrays import MAX_SHARDS, ShardedTable, shard_of, write_table
from carteira.llm.text_arrays import Texts, find_words, hash_words, mix, slices
from carteira.session import run_dir

BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
# Tokens whose pairs a task gathers before it passes their counts on.
_FLUSH_TOKENS = 3_000_000
_COUNTS = "shard int, first binary, runs binary, second binary, counts binary"
_WORDS = "shard int, words binary, counts binary, places binary, classes binary"


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays are stored, and the totals of the training texts."""

    folder: str
    n_shards: int
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: tuple[float, float, float]
    place_discounts: tuple[float, float, float]
    place_backoff: float


def token_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of the texts (their words, then an end), the token before it, and where each text begins."""
    words = find_words(texts)
    bounds = words.bounds + np.arange(len(texts) + 1)
    second = np.full(bounds[-1], END)
    inner = np.ones(len(second), dtype=bool)
    inner[bounds[1:] - 1] = False
    second[inner] = hash_words(texts, words)
    first = np.concatenate([[BEGIN], second[:-1]])
    first[bounds[:-1]] = BEGIN
    return first, second, bounds


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per pair, in the shard of its first word."""
    low = mix(first * np.uint64(0xD6E8FEB86659FD93) + second)
    return (first & np.uint64(0xFFF << 52)) | (low >> np.uint64(12))


def _merge(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal pairs added up, sorted by first and then second word."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    at = np.flatnonzero(new)
    return first[at], second[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def discounts(classes: np.ndarray) -> tuple[float, float, float]:
    """The modified discounts for counts of one, two and more, from the numbers of counts of 1, 2, 3 and 4.

    Where a class is empty, as in small corpora, the plain discount of one half is used for all.
    """
    if (classes[:4] <= 0).any():
        return 0.5, 0.5, 0.5
    n1, n2, n3, n4 = (float(n) for n in classes[:4])
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype("<i8")


def train(docs: DataFrame, n_shards: int | None = None) -> NgramModel:
    """Count the texts of ``docs`` and store the model in a new folder on the cluster's shared storage.

    A null text counts as empty and consists of its end alone. Without rows the model is empty, and scoring
    gives every token the same probability. ``n_shards`` defaults to the session's shuffle partitions; a shard
    must fit a task's memory. The folder is kept for as long as the model is used.
    """
    spark = docs.sparkSession
    shards = min(MAX_SHARDS, n_shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = run_dir(spark, "ngram-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of a task by the shard of their first word, each first word written once."""
        def flush(parts: list) -> pa.RecordBatch:
            first, second = (np.concatenate(p) for p in zip(*parts))
            first, second, counts = _merge(first, second, np.ones(len(first), np.uint32))
            rows = []
            cuts = np.searchsorted(shard_of(first, shards), np.arange(shards + 1))
            for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if a < b:
                    begin = np.flatnonzero(np.concatenate([[True], first[a + 1:b] != first[a:b - 1]]))
                    runs = np.diff(np.append(begin, b - a)).astype("<u4")
                    rows.append((shard, first[a:b][begin].tobytes(), runs.tobytes(), second[a:b].tobytes(),
                                 counts[a:b].astype("<u4").tobytes()))
            return _batch(rows, ["shard", "first", "runs", "second", "counts"])

        parts, size = [], 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                parts.append(token_pairs(texts)[:2])
                size += len(parts[-1][0])
                if size >= _FLUSH_TOKENS:
                    yield flush(parts)
                    parts, size = [], 0
        if size:
            yield flush(parts)

    def store_pairs(table: pa.Table) -> pa.Table:
        """Store the pairs and first words of a shard; pass on, by second word, counts and numbers of first words."""
        shard = table.column("shard")[0].as_py()
        runs = _joined(table, "runs", "<u4")
        first, second, counts = _merge(np.repeat(_joined(table, "first", "<u8"), runs), _joined(table, "second", "<u8"),
                                       _joined(table, "counts", "<u4").astype(np.int64))
        begin = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        seen = {f"seen_{i}": np.add.reduceat(counts == i if i < 3 else counts > 2, begin, dtype="<i8") for i in (1, 2, 3)}
        write_table(folder, "first", shard, first[begin], {"total": np.add.reduceat(counts, begin).astype("<i8"), **seen})
        keys = pair_keys(first, second)
        order = np.argsort(keys)
        write_table(folder, "pair", shard, keys[order], {"count": counts[order].astype("<i8")})
        order = np.argsort(second)
        words = second[order]
        begin = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        totals = np.add.reduceat(counts[order], begin).astype("<i8")
        places = np.diff(np.append(begin, len(words))).astype("<i8")
        words, classes = words[begin], _classes(counts)
        cuts = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
        rows = [(to, words[a:b].tobytes(), totals[a:b].tobytes(), places[a:b].tobytes(),
                 (classes if to == shard_of(words[:1], shards)[0] else 0 * classes).tobytes())
                for to, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.Table.from_batches([_batch(rows, ["shard", "words", "counts", "places", "classes"])])

    def store_words(table: pa.Table) -> pa.Table:
        """Store the words of a shard; return its totals."""
        words, at = np.unique(_joined(table, "words", "<u8"), return_inverse=True)
        counts, places = np.zeros(len(words), "<i8"), np.zeros(len(words), "<i8")
        np.add.at(counts, at, _joined(table, "counts", "<i8"))
        np.add.at(places, at, _joined(table, "places", "<i8"))
        write_table(folder, "word", table.column("shard")[0].as_py(), words, {"count": counts, "places": places})
        pair_classes = _joined(table, "classes", "<i8").reshape(-1, 4).sum(axis=0)
        more = [int((places == 1).sum()), int((places == 2).sum()), int((places > 2).sum())]
        totals = [int(counts.sum()), len(words), int(places.sum()), *pair_classes.tolist(), *_classes(places).tolist(), *more]
        return pa.table({"shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
                         "totals": pa.array([totals], pa.list_(pa.int64()))})

    pairs = docs.select("text").mapInArrow(count, _COUNTS).groupBy("shard").applyInArrow(store_pairs, _WORDS)
    done = pairs.groupBy("shard").applyInArrow(store_words, "shard int, totals array<long>").collect()
    totals = np.sum([r["totals"] for r in done], axis=0) if done else np.zeros(14, np.int64)
    place_discounts = discounts(totals[7:11])
    backoff = float(totals[11:14] @ np.array(place_discounts)) / max(1, int(totals[2])) if done else 1.0
    return NgramModel(folder, shards, int(totals[0]), int(totals[1]), int(totals[2]), discounts(totals[3:7]),
                      place_discounts, backoff)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names)


def _joined(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


class Scorer:
    """The model's arrays, mapped into the memory of one worker."""

    def __init__(self, model: NgramModel) -> None:
        self.model = model
        columns = {"count": "<i8", "places": "<i8"}
        self._words = ShardedTable(model.folder, "word", model.n_shards, columns)
        self._first = ShardedTable(model.folder, "first", model.n_shards,
                                   {"total": "<i8", "seen_1": "<i8", "seen_2": "<i8", "seen_3": "<i8"})
        self._pairs = ShardedTable(model.folder, "pair", model.n_shards, {"count": "<i8"})

    def __call__(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token ``second`` after ``first``: its count in training, and its log10 probability."""
        model = self.model
        words, word_at = np.unique(second, return_inverse=True)
        found = self._words.lookup(words)
        places = found["places"]
        lower = ((places - _discount(places, model.place_discounts)) / max(1, model.n_pairs)
                 + model.place_backoff / (model.n_words + 1))[word_at]
        contexts, context_at = np.unique(first, return_inverse=True)
        stats = self._first.lookup(contexts)
        total = np.maximum(stats["total"], 1)
        # What the discounts take from a context's pairs backs off; after an unknown word, everything does.
        mass = sum(amount * stats[f"seen_{i}"] for i, amount in enumerate(model.pair_discounts, 1))
        backoff = np.where(stats["total"] > 0, mass / total, 1.0)
        keys, key_at = np.unique(pair_keys(first, second), return_inverse=True)
        count = self._pairs.lookup(keys)["count"]
        own = (count - _discount(count, model.pair_discounts))[key_at] / total[context_at]
        return found["count"][word_at], np.log10(own + backoff[context_at] * lower)


def _discount(counts: np.ndarray, amounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *amounts])[np.minimum(counts, 3)]


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under word frequencies alone,
    each count raised by one. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for texts in slices(batch.column("text")):
                first, second, bounds = token_pairs(texts)
                counts, scores = scorer(first, second)
                base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
                columns = [np.diff(bounds), np.add.reduceat((counts > 0).astype(np.int64), bounds[:-1]),
                           np.add.reduceat(base, bounds[:-1]), np.add.reduceat(scores, bounds[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), *map(pa.array, columns)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
