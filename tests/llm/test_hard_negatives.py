"""Hard negatives against plain Python integers, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carteira.llm.hard_negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def expected_negatives(rows, every=10, count=5):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows}
    found = []
    for anchor in (i for i in whole if i % every == 0):
        vector, label = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in whole.items() if i != anchor)
        for score, positive in [r for r in ranked if whole[r[1]][1] == label][:count]:
            hard = [(s, i) for s, i in ranked if whole[i][1] != label and -80 * score <= -100 * s <= -100 * score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(hard[:count], 1)]
    return sorted(found)


def mined(spark, rows, every=10):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("bits", [3, 9, 20, 24, 27])
def test_packed_products_are_exact(bits):
    rng = np.random.default_rng(bits)
    anchors, rows = (rng.integers(-(1 << bits), 1 << bits, (n, 7)).astype(float) for n in (5, 13))
    assert (packed_products(anchors, rows) == anchors.astype(np.int64) @ rows.astype(np.int64).T).all()


@pytest.mark.parametrize("labels", [1, 2, 5])
def test_hard_negatives_equal_brute_force(spark, labels):
    chance = random.Random(labels)
    centres = [[chance.uniform(-1, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [x + chance.gauss(0, 0.1) for x in chance.choice(centres)], chance.randrange(labels), "x") for i in range(400)]
    # A third are copies of one vector, so most scores are tied.
    rows += [(400 + i, centres[0], i % labels, "x") for i in range(200)]
    assert mined(spark, rows) == expected_negatives(rows)


def test_odd_vectors(spark):
    good = [(i, [1.0, 0.1 * i], i % 2, None) for i in range(12)]
    odd = [(20, None, 0, "x"), (30, [1.0, None], 0, "x"), (40, [1.0, float("nan")], 0, "x"), (50, [float("inf"), 1.0], 0, "x"),
           (60, [1.0, 1.0], None, "x"), (70, [1.0], 0, "x"), (80, [], 0, "x"), (None, [1.0, 1.0], 0, "x"), (11, [1.0, 1.1], 1, "x")]
    assert mined(spark, good + odd) == expected_negatives(good)
    large = good + [(90, [1e6, 2e6], 0, None), (91, [1e6, 2e6], 0, None), (92, [9e5, 2e6], 1, None)]
    assert mined(spark, large) == expected_negatives(large)
    for rows in ([], [(0, [1.0], 1, "x")], odd[:5], good[1:9]):
        assert mined(spark, rows) == []
    with pytest.raises(Exception, match="64-bit"):
        mined(spark, [(i, [1e10, 1e10], i % 2, "x") for i in range(11)])
