"""The stored Kneser-Ney model against the formulas written out with dictionaries."""

import math
import re
from collections import Counter, defaultdict

import pytest

from carteira.llm import ngram_model

TEXTS = ["the cat sat on the mat", "the cat ate the rat", "The CAT sat", "", None, "a a a a the cat", "x\ty\nz the cat",
         "the rat sat on the cat on the mat", "é é ß the mat " * 3, "word " + "long" * 40]


def expected(training, texts):
    tokens = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["</s>"]
              for t in training]
    pairs = Counter(p for t in tokens for p in zip(["<s>"] + t, t))
    counts = Counter(w for t in tokens for w in t)
    places = Counter(w for _, w in pairs)
    after = defaultdict(Counter)
    for (v, w), n in pairs.items():
        after[v][w] = n

    def amounts(values):
        n = [sum(v == k for v in values) for k in (1, 2, 3, 4)]
        if 0 in n:
            return [0, .5, .5, .5]
        y = n[0] / (n[0] + 2 * n[1])
        raw = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
        return [0, *[min(max(d, .05), i + .95) for i, d in enumerate(raw)]]

    dp, dw = amounts(pairs.values()), amounts(places.values())

    def lower(w):
        n = places[w]
        return (n - dw[min(n, 3)]) / len(pairs) + sum(dw[min(k, 3)] for k in places.values()) / len(pairs) / (len(counts) + 1)

    def p(v, w):
        total = sum(after[v].values())
        if not total:
            return lower(w)
        n = after[v][w]
        return (n - dp[min(n, 3)] + sum(dp[min(k, 3)] for k in after[v].values()) * lower(w)) / total

    total, vocabulary = sum(counts.values()), len(counts)
    rows = []
    for t in texts:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["</s>"]
        rows.append((len(words), sum(counts[w] > 0 for w in words),
                     sum(math.log10((counts[w] + 1) / (total + vocabulary + 1)) for w in words),
                     sum(math.log10(p(v, w)) for v, w in zip(["<s>"] + words, words))))
    everything = [*counts, "unseen"]
    for v in ["<s>", "the", "unseen"]:
        assert sum(p(v, w) for w in everything) == pytest.approx(1)
    return rows


@pytest.mark.parametrize("shards", [1, 5])
def test_scores_match_the_formulas(spark, shards):
    texts = TEXTS + ["the unknown dog sat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_model.train(docs.where("doc_id < 10"), n_shards=shards)
    found = ngram_model.score_texts(docs, model).orderBy("doc_id").collect()
    for row, (n_tokens, n_known, base, score) in zip(found, expected(TEXTS, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert (row.base_score, row.score) == pytest.approx((base, score))


def test_a_pair_seen_once_is_likelier_than_an_unseen_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "a d")], "doc_id long, text string")
    model = ngram_model.train(docs.where("doc_id < 3"), n_shards=2)
    scores = {r.doc_id: r.score for r in ngram_model.score_texts(docs, model).collect()}
    # Under the plain discount of one half, "b" after "a" has 1/2 of its own and 1/2 of its lower-order probability,
    # and "d" after "a" has only the latter. Both words are equally frequent and end a text equally often.
    assert model.pair_discounts == (0.5, 0.5, 0.5)
    lower = 0.5 / 6 + 0.5 * 5 / 6 / 6
    assert scores[1] - scores[3] == pytest.approx(math.log10((0.5 + 0.5 * lower) / (0.5 * lower)))


def test_empty_training_gives_every_token_the_same_probability(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = ngram_model.train(docs.limit(0), n_shards=2)
    assert {r.doc_id: r.score for r in ngram_model.score_texts(docs, model).collect()} == {1: 0, 2: 0}
