"""Text quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field scores a line by its own
features, those of the line before and after it, and the labels of adjacent
lines. The forward-backward pass gives each line's probability of being good;
their mean, weighted by the length of the lines, is the quality of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.samples import bounded_sample
from carteira.llm.text_arrays import Texts, Words, find_words, hash_words, slices

_CLASSES = np.zeros(256, dtype=np.int64)
for _byte in range(256):
    _char = chr(_byte)
    _CLASSES[_byte] = (1 if _byte >= 0x80 or _char.islower() else 2 if _char.isupper() else 3 if _char.isdigit()
                       else 4 if _char in " \t\r\v\f" else 5 if _char in ".,;:?'\"()-" else 6)
OWN_FEATURES = 8


@dataclass(frozen=True)
class LineField:
    """Weights of the "good" state: by feature (own, previous and next line's, then a constant), and
    ``transitions[a, b]`` for a line in state a followed by one in state b (0 bad, 1 good)."""

    weights: np.ndarray
    transitions: np.ndarray


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes, and the range of lines of each text.

    A text without a newline is one line, an empty text as well. Features are shares of character classes,
    of words that repeat the word before, of a line's length, and whether an earlier line of the text is equal.
    """
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    # A newline at the very end of a text opens an empty line, which starts where the next text does.
    per_text = np.searchsorted(breaks, texts.offsets)
    bounds = per_text + np.arange(len(texts) + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    ends = np.empty(len(starts), np.int64)
    ends[:-1] = starts[1:] - (owner[:-1] == owner[1:])
    ends[-1] = texts.offsets[-1]
    lengths = np.maximum(ends - starts, 0)
    line_of = np.repeat(np.arange(len(starts)), np.append(starts[1:], len(texts.data)) - starts)
    classes = np.bincount(line_of * 8 + _CLASSES[texts.data], minlength=8 * len(starts)).reshape(-1, 8)
    total = np.maximum(lengths, 1)
    words = find_words(texts)
    hashes = hash_words(texts, words)
    word_line = line_of[words.starts] if len(words.starts) else np.zeros(0, np.int64)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_line[1:] == word_line[:-1])
    n_words = np.bincount(word_line, minlength=len(starts))
    whole = np.zeros(len(starts), np.uint64)
    full = lengths > 0
    whole[full] = hash_words(texts, Words(starts[full], ends[full], bounds))
    order = np.lexsort((np.arange(len(starts)), whole, owner))
    repeated = np.zeros(len(starts))
    same = (whole[order][1:] == whole[order][:-1]) & (owner[order][1:] == owner[order][:-1]) & full[order][1:]
    repeated[order[1:][same]] = 1
    own = np.stack([
        classes[:, 2] / total, classes[:, 3] / total, classes[:, 5] / total, classes[:, 6] / total,
        np.bincount(word_line, again, len(starts)) / np.maximum(n_words, 1),
        np.minimum(1, n_words / 20), np.minimum(2, lengths / np.maximum(n_words, 1) / 10), repeated], axis=1)
    return own, lengths, bounds


def with_neighbours(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Own features, those of the line before and after in the same text (zero at its ends), and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]], after[bounds[1:] - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def forward_backward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray,
                     weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected transition counts, weighted per line if asked.

    ``scores`` favour "good" over "bad" per line. All texts advance together, one line at a time, longest first,
    so the work in Python grows with the longest text and not with their number.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = bounds[:-1][order], sizes[order]
    emit = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    emit /= emit.sum(axis=1, keepdims=True)
    move = np.exp(transitions)
    forward, backward, norms = np.empty_like(emit), np.ones_like(emit), np.ones(len(emit))
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for t in range(longest):
        at = begins[:active[t]] + t
        value = emit[at] if t == 0 else (forward[at - 1] @ move) * emit[at]
        norms[at] = value.sum(axis=1)
        forward[at] = value / norms[at][:, None]
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = begins[:active[t]] + t
        message = emit[at] * backward[at] / norms[at][:, None]
        pairs += forward[at - 1].T @ (message if weights is None else message * weights[at][:, None]) * move
        backward[at - 1] = message @ move.T
    good = forward * backward
    return good[:, 1] / np.maximum(good.sum(axis=1), 1e-300), pairs


def fit_line_field(docs: DataFrame, labels: DataFrame, max_texts: int = 5_000, steps: int = 120,
                   ridge: float = 1e-3) -> LineField:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    A text's label holds for all its lines; the transitions then learn that labels seldom change within a text.
    About ``max_texts`` labelled texts are used, chosen by a hash of doc_id, and of each at most 32 lines spread
    over the text count for the fit. Without labels every text scores one half.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, max_texts)), "doc_id").select("text", "label")

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                own, lengths, bounds = line_features(texts)
                full = with_neighbours(own, bounds).astype(np.float32)
                picked = [full[np.unique(np.linspace(a, b - 1, min(b - a, 32)).astype(int))]
                          for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[texts.first:texts.first + len(texts)], pa.int32()),
                     pa.array([p.tobytes() for p in picked], pa.binary())], ["label", "features"])

    seen = rows.mapInArrow(observe, "label int, features binary").toPandas()
    width = 3 * OWN_FEATURES + 1
    weights, transitions = np.zeros(width), np.zeros((2, 2))
    if not len(seen) or seen["label"].nunique() < 2:
        return LineField(weights, transitions)
    parts = [np.frombuffer(f, np.float32).reshape(-1, width) for f in seen["features"]]
    features, sizes = np.concatenate(parts).astype(np.float64), np.array([len(p) for p in parts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    truth = np.repeat(seen["label"].to_numpy(np.float64), sizes)
    share = np.repeat(1 / sizes, sizes)  # every text weighs the same, however many lines it has, and so does each class
    balance = np.where(truth == 1, 0.5 / (truth @ share), 0.5 / ((1 - truth) @ share)) * share
    inner = np.ones(len(truth), dtype=bool)
    inner[bounds[:-1]] = False
    observed = np.diag(np.bincount(truth[inner].astype(int), balance[inner], 2))
    slope, square = [np.zeros(width), np.zeros((2, 2))], [np.zeros(width), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        good, pairs = forward_backward(features @ weights, bounds, transitions, balance)
        gradients = [features.T @ (balance * (truth - good)) - ridge * weights,
                     observed - pairs - ridge * transitions]
        for i, (gradient, value) in enumerate(zip(gradients, (weights, transitions))):
            slope[i] = 0.9 * slope[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient**2
            value += 0.15 * slope[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return LineField(weights, transitions)


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` (0 bad to 1 good), ``n_lines`` and ``n_bad_lines``.

    A null text counts as empty; an empty text is one empty line.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, n_lines, n_bad = [], [], []
            for texts in slices(batch.column("text")):
                own, lengths, bounds = line_features(texts)
                good, _ = forward_backward(with_neighbours(own, bounds) @ field.weights, bounds, field.transitions)
                weight = np.maximum(lengths, 1)
                scores.append(np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1]))
                n_lines.append(np.diff(bounds))
                n_bad.append(np.add.reduceat((good < 0.5).astype(np.int64), bounds[:-1]))
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.clip(np.concatenate(scores), 0, 1)),
                     pa.array(np.concatenate(n_lines)), pa.array(np.concatenate(n_bad))],
                    ["doc_id", "score", "n_lines", "n_bad_lines"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, n_lines long, n_bad_lines long")
