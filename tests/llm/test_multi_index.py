"""Nearest neighbours on small, repeated and ordinary tables of vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carteira.llm.multi_index import search_nearest


def nearest(points, ids, query, count=10):
    distance = np.sqrt(((points - points[ids.index(query)])**2).sum(axis=1))
    return [ids[i] for i in np.lexsort((ids, distance)) if ids[i] != query][:count]


def searched(spark, points, ids, every=1):
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in zip(ids, points)], "vec_id long, embedding array<double>")
    found = {}
    for row in search_nearest(vectors, F.col("vec_id") % every == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    return found


@pytest.mark.parametrize("count", [2, 5, 12])
def test_small_tables_give_every_neighbour(spark, count):
    points = np.random.default_rng(count).normal(size=(count, 6))
    found = searched(spark, points, list(range(count)))
    assert {q: len(near) for q, near in found.items()} == {q: min(10, count - 1) for q in range(count)}


def test_a_repeated_id_is_one_vector(spark):
    points = np.random.default_rng(1).normal(size=(14, 6))
    again = np.concatenate([points, points[3:4], points[3:4]])
    assert searched(spark, again, [*range(14), 3, 3]) == searched(spark, points, list(range(14)))


def test_recall_at_the_default_share(spark):
    points, ids = np.random.default_rng(2).normal(size=(4000, 16)), list(range(4000))
    found = searched(spark, points, ids, every=100)
    shared = [len(set(found[q]) & set(nearest(points, ids, q))) for q in range(0, 4000, 100)]
    assert sum(shared) >= 0.9 * 10 * len(shared)
