"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised separately, so a few centroids per half
make many cells, one for each pair of centroids. A query visits the cells in
order of the summed distances of their two centroids, which a heap yields one by
one, until it has seen its share of the index. The vectors of those cells are
then ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.samples import bounded_sample
from carteira.session import shared_dir

# Vectors and queries that one task compares with each other at a time.
INDEX_BLOCK, QUERY_BLOCK = 20_000, 2_000


@dataclass(frozen=True)
class Codebooks:
    """Centroids of the first and of the second half of the vectors, at most 64 each."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its centroids, up to a constant per vector."""
        cut = self.first.shape[1]
        return tuple((c**2).sum(axis=1) - 2 * part @ c.T
                     for part, c in ((vectors[:, :cut], self.first), (vectors[:, cut:], self.second)))


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has the right length, no null or non-finite component, and is not all zero."""
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(points: np.ndarray, k: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Lloyd's k-means from distinct starting points; fewer than ``k`` centroids where there are fewer points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]].astype(np.float64)
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, points[:, d], len(centres)) for d in range(points.shape[1])], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def visit_cells(first: np.ndarray, second: np.ndarray, weights: np.ndarray, enough: float, sizes: np.ndarray,
                least: int) -> dict[int, int]:
    """The cells a query visits: per centroid of the first half, a bit for each one of the second.

    ``first`` and ``second`` are the query's distances to the centroids. Cells come in order of their sum; the
    heap holds the next candidate of each started row. Stops once the visited ``weights`` reach ``enough`` and
    the visited cells hold ``least`` vectors by their ``sizes``, or when no cell is left.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, visited, seen, held = [(a[0] + b[0], 0, 0)], {}, 0.0, 0
    while heap and (seen < enough or held < least):
        _, i, j = heapq.heappop(heap)
        row, column = int(rows[i]), int(columns[j])
        visited[row] = visited.get(row, 0) | 1 << column
        seen += weights[row, column]
        held += sizes[row, column]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return visited


def search_nearest(vectors: DataFrame, is_query: Column, neighbours: int = 10, visit_share: float = 0.65,
                   n_centroids: int = 64, max_sample: int = 20_000) -> DataFrame:
    """For each query its nearest other vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds are the queries. ``score`` is the
    Euclidean distance of the original vectors; ties go to the smaller vec_id. Vectors that are null, all zero, of
    another length than most, or with a null or non-finite component take no part; of rows that repeat a vec_id one
    counts, the one with the smallest vector. A query with fewer others than ``neighbours`` gets all. The centroids are fitted on at
    most about ``max_sample`` vectors, and every vector is indexed. ``visit_share`` trades speed for recall: well
    clustered vectors need a few hundredths, vectors without structure over half.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    common = vectors.where(F.size("embedding") > 1).groupBy(F.size("embedding").alias("size")).count()
    common = common.orderBy(F.desc("count"), "size").first()
    if common is None:
        return empty
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(usable("embedding", common["size"]))
    rows = rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("embedding", "is_query")).alias("r")).select(
        "vec_id", "r.*").checkpoint()
    sample = bounded_sample(rows, max_sample, "vec_id").select("embedding").toArrow().column(0).combine_chunks()
    if not len(sample):
        return empty
    points, half = _matrix(sample), (common["size"] + 1) // 2
    books = Codebooks(centroids(points[:, :half], n_centroids), centroids(points[:, half:], n_centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = [d.argmin(axis=1).astype(np.int32) for d in books.distances(_matrix(batch.column("embedding")))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)],
                                                 [*batch.schema.names, "first", "second"])

    index = rows.mapInArrow(assign, "vec_id long, embedding array<double>, is_query boolean, first int, second int")
    index = index.checkpoint()
    # At most 64 x 64 rows.
    sizes = index.groupBy("first", "second").agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("q"))
    sizes = sizes.toPandas()
    weights = np.zeros((len(books.first), len(books.second)))
    weights[sizes["first"], sizes["second"]] = sizes["n"]
    per_row, n_queries, held = weights.sum(axis=1), int(sizes["q"].sum()), weights
    # A crowded cell counts like a few ordinary ones, or copies of one vector would use up every search.
    weights = np.minimum(weights, 4 * weights[weights > 0].mean())
    enough = visit_share * weights.sum()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = books.distances(_matrix(batch.column("embedding")))
            visits = [(i, row, bits) for i in range(batch.num_rows)
                      for row, bits in visit_cells(first[i], second[i], weights, enough, held, neighbours + 1).items()]
            at, row, bits = (np.array(c, t) for c, t in zip(zip(*visits), (np.int64, np.int32, np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(at), batch.column("embedding").take(at), pa.array(row),
                 pa.array(bits.view(np.int64))], ["query_id", "embedding", "first", "cells"])

    queries = index.where("is_query").select("vec_id", "embedding").mapInArrow(
        visit, "query_id long, embedding array<double>, first int, cells long")
    # Blocks of the index meet blocks of queries, so neither side of a task grows with the data.
    query_blocks = -(-max(1, n_queries) // QUERY_BLOCK)
    index_blocks = F.element_at(F.array(*[F.lit(int(-(-max(1, n) // INDEX_BLOCK))) for n in per_row]), F.col("first") + 1)
    entries = index.select(
        "vec_id", "embedding", F.lit(None).cast("long").alias("cells"), "second", "first",
        F.pmod(F.xxhash64("vec_id"), index_blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select(
        F.col("query_id").alias("vec_id"), "embedding", "cells", F.lit(0).alias("second"), "first",
        F.explode(F.sequence(F.lit(0), index_blocks - 1)).alias("block"),
        F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block"))

    def compare(rows: pa.Table) -> pa.Table:
        """Rank the entries of a block for each query, which is a row with a set of ``cells``."""
        ids, second = rows.column("vec_id").to_numpy(), rows.column("second").to_numpy().astype(np.uint64)
        vectors, cells = _matrix(pa.concat_arrays(rows.column("embedding").chunks)), rows.column("cells")
        is_entry = cells.is_null().to_numpy()
        bits = cells.fill_null(0).to_numpy().view(np.uint64)
        stored, stored_ids, second = vectors[is_entry], ids[is_entry], second[is_entry]
        found = []
        for query in np.flatnonzero(~is_entry):
            at = np.flatnonzero((bits[query] >> second & np.uint64(1) == 1) & (stored_ids != ids[query]))
            distance = np.sqrt(((stored[at] - vectors[query])**2).sum(axis=1))
            best = np.lexsort((stored_ids[at], distance))[:neighbours]
            found.append((np.full(len(best), ids[query]), stored_ids[at[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = (entries.unionByName(asked).groupBy("first", "block", "query_block")
            .applyInArrow(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
