"""The scan for toxic segments against their definition."""

import time

import numpy as np
import pytest

from carteira.llm.toxicity import maximal_segments


def by_definition(scores, offset=0):
    """The highest-scoring segment, then the same on both sides of it."""
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    best = max(((totals[j] - totals[i], i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    score, i, j = best
    if score <= 0:
        return []
    return by_definition(scores[:i], offset) + [(offset + i, offset + j, score)] + by_definition(scores[j:], offset + j)


def scanned(scores):
    return maximal_segments(np.concatenate([[0.0], np.cumsum(scores)]), np.flatnonzero(scores > 0))


@pytest.mark.parametrize("seed", range(40))
def test_all_segments_are_found(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(rng.uniform(-0.8, 0.5), 1, rng.integers(0, 40))
    found, expected = scanned(scores), by_definition(scores)
    assert [s[:2] for s in found] == [s[:2] for s in expected]
    assert [s[2] for s in found] == pytest.approx([s[2] for s in expected])


@pytest.mark.parametrize("drift", [-3.0, -1.5, -1.0, -0.5])
def test_very_many_separate_hits_take_linear_time(drift):
    scores = np.tile([1.0, drift], 200_000)
    began = time.perf_counter()
    assert scanned(scores)
    assert time.perf_counter() - began < 5
