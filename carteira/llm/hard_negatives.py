"""Hard negatives for contrastive training, from exact integer products of vectors.

An anchor's positives are the nearest rows with its own label. Its hard negatives for a positive are rows with another
label that are almost as near as the positive, but not nearer.

Scores are inner products of integer components. Several rows are packed into one wide integer: their components are
made non-negative by a bias and put into separate fields. One product of that integer with an anchor's component then
multiplies all of them, the fields of the summed products hold the scores, and taking the biases off again leaves
them exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.session import shared_dir

# Whole numbers of so many bits are exact in a double, whose matrix products are the fastest.
EXACT_BITS = 53

# Vector components of the anchors, and of the rows, that meet in one task at most.
BLOCK_COMPONENTS = 12_000_000

# Anchors and rows whose scores are held at a time.
TILE_ANCHORS, TILE_ROWS = 200, 10_000

NEGATIVES = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, both of whole numbers.

    As many rows share one integer as it has room for fields. Components so large that not even one field fits a
    double are multiplied as Python integers, which have any width.
    """
    anchor_bias, row_bias = (int(-min(m.min(), 0)) for m in (anchors, rows))
    dimensions = anchors.shape[1]
    largest = dimensions * (int(anchors.max()) + anchor_bias) * (int(rows.max()) + row_bias)
    width = max(1, largest.bit_length())
    fields = EXACT_BITS // width
    if not fields:
        scores = np.vectorize(int, otypes=[object])(anchors) @ np.vectorize(int, otypes=[object])(rows).T
        if max(abs(scores.min()), abs(scores.max())) >= 1 << 63:
            raise OverflowError("the inner product of two vectors does not fit a 64-bit integer")
        return scores.astype(np.int64)
    n_packed = -(-len(rows) // fields)
    biased = np.zeros((fields * n_packed, dimensions))
    biased[:len(rows)] = rows + row_bias
    packed = np.tensordot(2.0 ** (width * np.arange(fields)), biased.reshape(fields, n_packed, dimensions), 1)
    sums = ((anchors + anchor_bias) @ packed.T).astype(np.int64)
    scores = np.concatenate([sums >> width * field & (1 << width) - 1 for field in range(fields)], axis=1)[:, :len(rows)]
    # The biased components a + p and r + q give a * r + q * a + p * r + p * q, summed over all dimensions.
    of_anchors, of_rows = (m.sum(axis=1).astype(np.int64) for m in (anchors, rows))
    return scores - (row_bias * of_anchors[:, None] + anchor_bias * of_rows + dimensions * anchor_bias * row_bias)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pa.concat_arrays(vectors.chunks).flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """The components times ``scale``, rounded down."""
    return np.floor(vectors.astype(np.float64) * scale)


def _tiles(count: int, size: int) -> Iterator[slice]:
    return (slice(i, i + size) for i in range(0, count, size))


def _first_of_each(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((vec_id, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def _stack(parts: list[tuple[np.ndarray, ...]], width: int) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * width


def _table(names: tuple[str, ...], parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, _stack(parts, len(names)))})


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives the nearest rows of other labels that are no nearer than it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; rows where ``is_anchor`` holds are the anchors. A row's
    score is the inner product of its components times ``scale``, rounded down, with those of the anchor. Higher scores
    come first, ties go to the smaller vec_id. An anchor's positives are its first other rows of the same label. A
    negative's score is at least ``least_percent`` hundredths of the positive's and at most equal to it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``;
    nothing for an anchor without positives or a positive without negatives. Rows with a null vec_id, label or vector,
    with a null or non-finite component, or of another length than most take no part. Of rows that repeat a vec_id one
    counts, the smallest by label and vector. A score beyond 64 bits fails the job.

    Every anchor meets every row, in blocks of bounded size whatever the labels are, and only the best few of a block
    leave it.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    once = valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("r")).select("vec_id", "r.*")
    once = once.checkpoint()
    sizes = once.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).orderBy(F.desc("n"), "size").first()
    if sizes is None or not sizes["anchors"]:
        return spark.createDataFrame([], schema)
    rows = once.where(F.size("embedding") == sizes["size"])
    per_block = max(1, BLOCK_COMPONENTS // sizes["size"])
    anchor_blocks = -(-sizes["anchors"] // per_block)
    # Large blocks move little data; there are at least as many as the cluster has cores.
    row_blocks = max(-(-sizes["n"] // per_block), -(-spark.sparkContext.defaultParallelism // anchor_blocks))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    spread_rows = rows.select("vec_id", "label", "embedding", block(row_blocks).alias("row_block"),
                              everywhere(anchor_blocks).alias("anchor_block"))

    def meet(anchors: DataFrame, compare: Callable, found: str) -> DataFrame:
        """``compare`` on every block of ``anchors`` and every block of rows."""
        spread = anchors.withColumns({"anchor_block": block(anchor_blocks), "row_block": everywhere(row_blocks)})
        # Both sides come from the same rows. Under equal names Spark can take one's columns for the other's and drop them.
        others = spread_rows.withColumnsRenamed({c: f"of_{c}" for c in ("vec_id", "label", "embedding")})

        def compared(some: pa.Table, rows: pa.Table) -> pa.Table:
            return compare(some, rows.rename_columns([name.removeprefix("of_") for name in rows.column_names]))

        return (spread.groupBy("anchor_block", "row_block").cogroup(others.groupBy("anchor_block", "row_block"))
                .applyInArrow(compared, found))

    def find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return _table(NEGATIVES[:3], [])
        a_ids, r_ids = (t.column("vec_id").to_numpy() for t in (anchors, rows))
        a_vectors, r_vectors = (_matrix(t.column("embedding")) for t in (anchors, rows))
        a_labels, r_labels = (t.select(["label"]).to_pandas().groupby("label").indices for t in (anchors, rows))
        best = []
        for label in a_labels.keys() & r_labels.keys():
            for tile in _tiles(len(a_labels[label]), TILE_ANCHORS):
                some, same, found = a_labels[label][tile], r_labels[label], []
                left = _whole(a_vectors[some], scale)
                for others in _tiles(len(same), TILE_ROWS):
                    ids = r_ids[same[others]]
                    scores = packed_products(left, _whole(r_vectors[same[others]], scale))
                    # One more than needed, as the anchor itself may be among them.
                    spare = max(0, len(ids) - positives - 1)
                    bound = np.partition(scores, spare, axis=1)[:, spare]
                    at, column = np.nonzero((scores >= bound[:, None]) & (ids != a_ids[some][:, None]))
                    first = _first_of_each(at, scores[at, column], ids[column], positives)
                    found.append((a_ids[some][at[first]], ids[column[first]], scores[at[first], column[first]]))
                anchor, positive, score = _stack(found, 3)
                first = _first_of_each(anchor, score, positive, positives)
                best.append((anchor[first], positive[first], score[first]))
        return _table(NEGATIVES[:3], best)

    def find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return _table(NEGATIVES, [])
        # One line per anchor and positive, with the range of scores that its negatives may have.
        chosen = anchors.column("positives").to_pylist()
        owner = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])
        positive_ids = np.array([p["positive_id"] for c in chosen for p in c])
        highest = np.array([p["positive_score"] for c in chosen for p in c])
        lowest = np.array([-(-least_percent * p["positive_score"] // 100) for c in chosen for p in c])
        labels = pd.factorize(np.concatenate([t.column("label").to_numpy() for t in (anchors, rows)]))[0]
        a_ids, r_ids = (t.column("vec_id").to_numpy() for t in (anchors, rows))
        a_vectors, r_vectors = (_matrix(t.column("embedding")) for t in (anchors, rows))
        best = []
        for tile in _tiles(len(anchors), TILE_ANCHORS):
            left, found = _whole(a_vectors[tile], scale), []
            lines = np.arange(*np.searchsorted(owner, [tile.start, tile.stop]))
            for others in _tiles(len(rows), TILE_ROWS):
                scores = packed_products(left, _whole(r_vectors[others], scale))
                differ = labels[:len(anchors)][tile, None] != labels[len(anchors):][others]
                for line in lines:
                    of = scores[owner[line] - tile.start]
                    at = np.flatnonzero((of <= highest[line]) & (of >= lowest[line]) & differ[owner[line] - tile.start])
                    first = at[np.lexsort((r_ids[others][at], -of[at]))[:negatives]]
                    found.append((np.full(len(first), line), r_ids[others][first], of[first]))
            line, negative, score = _stack(found, 3)
            first = _first_of_each(line, score, negative, negatives)
            line = line[first].astype(np.int64)
            best.append((a_ids[owner[line]], positive_ids[line], highest[line], negative[first], score[first]))
        return _table(NEGATIVES, best)

    anchors = rows.where("is_anchor").select("vec_id", "label", "embedding")
    best = meet(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(best, "vec_id").checkpoint(), find_negatives,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

