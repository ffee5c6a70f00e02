"""Toxic passages: maximum-scoring segments over token log-odds.

A lexicon of word scores is learnt from labelled texts: the log-odds of a word
in toxic against other texts, shrunk by a Dirichlet prior that follows the
word's overall frequency. Stems are scored as well and stand in for words that
are not in the lexicon, because in many languages an insult takes more endings
than the labelled texts show. Of labelled near-copies only one counts, or every
word of a text copied often would look toxic. In a text, each known word scores its log-odds and
every word costs a little, so a stretch of words scores above zero only where
toxic words crowd. One linear scan finds all maximal segments. The scores of
segments in ordinary text follow an extreme-value law, which turns a text's
highest segment into a statistic corrected for its length; a logistic curve fitted
on the same labelled texts makes that a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.jaccard_join import shingle_sets
from carteira.llm.samples import bounded_sample
from carteira.llm.text_arrays import NOT_ALPHANUMERIC, Texts, Words, find_words, hash_words, slices, stems

SEGMENTS = "array<struct<start:int,end:int,score:double>>"
# Characters of a stem. The mark keeps a stem's hash apart from that of the same letters as a word.
STEM_LENGTH = 4
_STEM_MARK = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and stems by hash (sorted), the cost of a word, the extreme-value scale and the logistic curve."""

    words: np.ndarray
    scores: np.ndarray
    token_cost: float
    scale: float
    slope: float
    intercept: float


def _hash_stems(texts: Texts, words: Words) -> np.ndarray:
    return hash_words(texts, stems(texts, words, STEM_LENGTH)) ^ _STEM_MARK


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct word and stem of a slice, how many toxic and other texts hold it."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            words = find_words(texts, NOT_ALPHANUMERIC)
            rows = words.rows().astype(np.uint64)
            pairs = np.stack([np.concatenate([hash_words(texts, words), _hash_stems(texts, words)]), np.tile(rows, 2)])
            pairs = np.unique(pairs, axis=1) if pairs.size else pairs
            toxic = labels[texts.first + pairs[1].astype(np.int64)] == 1
            distinct, at = np.unique(pairs[0], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(np.bincount(at, toxic, len(distinct)).astype(np.int64)),
                 pa.array(np.bincount(at, ~toxic, len(distinct)).astype(np.int64))], ["word", "toxic", "other"])


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its smallest shingle hash, which near-copies mostly share; texts without words have none."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            values, bounds = shingle_sets(texts)
            full = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, len(texts)).take(pa.array(full)),
                 pa.array(values[bounds[full]].view(np.int64))], ["doc_id", "least"])


def one_of_near_copies(labelled: DataFrame) -> DataFrame:
    """Drop most near-copies from a bounded sample of texts: one text stays of those with the same smallest shingle."""
    least = labelled.select("doc_id", "text").mapInArrow(_least_shingles, "doc_id long, least long")
    kept = least.groupBy("least").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    return labelled.join(F.broadcast(kept), "doc_id", "left_semi")


def learn_lexicon(labelled: DataFrame, prior: float = 50.0, least_z: float = 3.5, max_words: int = 20_000) -> DataFrame:
    """Words and stems whose log-odds between toxic and other texts are significant: ``word`` (hash), ``score``.

    ``labelled`` has ``text`` and ``label`` (1 toxic, 0 not). ``max_words`` bounds
    the model: the most significant words are kept.
    """
    counts = (labelled.select("text", "label").mapInArrow(_word_counts, "word long, toxic long, other long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where(F.col("toxic") + F.col("other") > 2))
    sizes = labelled.agg(F.sum(F.col("label").cast("long")).alias("n_toxic"), F.count("label").alias("n")).first()
    n_toxic, n_other = float(sizes["n_toxic"] or 0), float((sizes["n"] or 0) - (sizes["n_toxic"] or 0))
    share = F.lit(prior) * (F.col("toxic") + F.col("other")) / F.lit(max(n_toxic + n_other, 1.0))
    toxic, other = F.col("toxic") + share, F.col("other") + share
    odds = F.log(toxic / (F.lit(n_toxic + prior + 1) - toxic)) - F.log(other / (F.lit(n_other + prior + 1) - other))
    z = odds / F.sqrt(1 / toxic + 1 / other)
    return (counts.select("word", odds.alias("score"), z.alias("z")).where(F.abs("z") >= least_z)
            .orderBy(F.abs("z").desc(), "word").limit(max_words).select("word", "score"))


def maximal_segments(totals: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    ``totals[i]`` is the sum of the first i scores; ``hits`` are the positions
    with a positive score. Returns (first, last + 1, score), left to right.
    """
    # Each segment knows the nearest earlier one that starts lower, so a search never looks at those between again.
    found: list[tuple[int, int, float, float, int]] = []
    for at in hits:
        start, end, low, high = int(at), int(at) + 1, totals[at], totals[at + 1]
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= low:
                back = found[back][4]
            if back < 0 or found[back][3] >= high:
                found.append((start, end, low, high, back))
                break
            start, low, earlier = found[back][0], found[back][2], found[back][4]
            del found[back:]
            back = earlier
    return [(start, end, float(high - low)) for start, end, low, high, _ in found]


def _word_scores(hashes: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The model's score of every hash, 0 where it has none."""
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    return np.where(model.words[at] == hashes, model.scores[at], 0.0)


def _score_slice(texts: Texts, model: ToxicityModel) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    """Per text: its segments as byte ranges with scores, and its number of words."""
    words = find_words(texts, NOT_ALPHANUMERIC)
    scores = np.full(len(words.starts), -model.token_cost)
    if len(model.words):
        own = _word_scores(hash_words(texts, words), model)
        scores += np.where(own == 0, _word_scores(_hash_stems(texts, words), model), own)
    hits = np.flatnonzero(scores > 0)
    cuts = np.searchsorted(hits, words.bounds)
    for row in range(len(texts)):
        begin, stop = words.bounds[row], words.bounds[row + 1]
        segments = []
        if cuts[row] < cuts[row + 1]:
            totals = np.concatenate([[0.0], np.cumsum(scores[begin:stop])])
            base = texts.offsets[row]
            segments = [(int(words.starts[begin + a] - base), int(words.ends[begin + b - 1] - base), s)
                        for a, b, s in maximal_segments(totals, hits[cuts[row]:cuts[row + 1]] - begin)]
        yield segments, int(stop - begin)


def _highest(segments: list[tuple[int, int, float]]) -> float:
    return max((score for _, _, score in segments), default=0.0)


def _statistic(highest: float, n_words: int, scale: float) -> float:
    """The exponent of the extreme-value law: the highest segment's scaled score, less the logarithm of the
    text's length, because longer texts reach higher scores by chance. It is 0 without segments."""
    return max(0.0, scale * highest - math.log1p(n_words / 100))


def find_toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``passages`` (UTF-8 byte ranges with scores).

    A null or empty text has no passages and the score of harmless text. Texts
    are read whole, whatever their length; other columns of ``docs`` are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probabilities, passages = [], []
            for texts in slices(batch.column("text")):
                for segments, n_words in _score_slice(texts, model):
                    x = model.slope * _statistic(_highest(segments), n_words, model.scale) + model.intercept
                    probabilities.append(1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))
                    passages.append([{"start": a, "end": b, "score": s} for a, b, s in segments])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(probabilities, pa.float64()), pa.array(passages, kind)],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, score double, passages {SEGMENTS}")


def extreme_value_scale(scores: np.ndarray, share: np.ndarray, token_cost: float) -> float:
    """The positive root of sum(share * exp(scale * score)) = 1, which rules how fast the
    chance of a high segment falls in ordinary text; 1 where no word scores above zero."""
    values = np.append(scores - token_cost, -token_cost)
    weights = np.append(share, max(0.0, 1 - share.sum()))
    if not len(scores) or values.max() <= 0 or float(weights @ values) >= 0:
        return 1.0
    low, high = 0.0, 1.0
    while weights @ np.exp(high * values) < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if weights @ np.exp(middle * values) < 1 else (low, middle)
    return high


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 30_000, token_cost: float = 1.0) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); rows without a label are ignored.

    At most about ``max_texts`` labelled texts are used, chosen by a hash of doc_id. Without
    labels of both kinds nothing can be learnt, and every text gets their share as its score.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, max_texts)), "doc_id")
    lexicon = learn_lexicon(one_of_near_copies(labelled)).toPandas().sort_values("word", key=lambda s: s.to_numpy().view(np.uint64))
    words, scores = lexicon["word"].to_numpy(np.int64).view(np.uint64), lexicon["score"].to_numpy(np.float64)
    draft = ToxicityModel(words, scores, token_cost, 1.0, 1.0, 0.0)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text its label, highest segment score and length; the scale is applied later."""
        for batch in batches:
            rows = [(_highest(segments), n) for texts in slices(batch.column("text"))
                    for segments, n in _score_slice(texts, draft)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([float(r[0]) for r in rows], pa.float64()),
                 pa.array([r[1] for r in rows], pa.int64())], ["label", "highest", "n_words"])

    seen = labelled.select("text", "label").mapInArrow(observe, "label int, highest double, n_words long").toPandas()
    other = seen[seen["label"] == 0]
    hit_share = (other["highest"] > 0).sum() / max(1, other["n_words"].sum())
    top = scores[scores > token_cost]
    scale = extreme_value_scale(top, np.full(len(top), hit_share / max(1, len(top))), token_cost)
    x = np.array([_statistic(t, n, scale) for t, n in zip(seen["highest"], seen["n_words"])])
    slope, intercept = fit_logistic(x, seen["label"].to_numpy(np.float64))
    return ToxicityModel(words, scores, token_cost, scale, slope, intercept)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x) by Newton's method; a flat curve where one class is missing."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.5
        return 0.0, math.log(share / (1 - share))
    design, weights = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - ridge * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
