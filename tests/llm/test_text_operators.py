"""Every text operator on small rows made up for the tests, odd ones included, against plain Python."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carteira.llm import (
    jaccard_join, language_id, line_quality, multi_index, packing, piece_codec, quality_rules, secret_scan, toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, score string, label string, n int"
ODD = [None, "", " ", "\n\n", "...", "one", "a  b \n c", "é ß " * 10, "long " * 30_000, "x" * 5_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like those the operators add."""
    return spark.createDataFrame([(i, t, "s", None, i) for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def made_up(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_toxic_words_are_learnt_and_located(spark, odd, empty):
    # Texts made up for the test, each with its own order of words, so that none is a near-copy of another.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in rng.permutation(40)[:30]) + (" vile awful" if i % 4 == 0 else "") for i in range(200)]
    docs = made_up(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    for row in toxicity.find_toxic_passages(docs, model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)
        for passage in row.passages:
            assert texts[row.doc_id][passage.start:passage.end] == "vile awful"
    assert toxicity.find_toxic_passages(odd, model).count() == len(ODD)
    untaught = toxicity.fit_toxicity(empty, labels.limit(0))
    assert toxicity.find_toxic_passages(odd, untaught).where("score between 0 and 1").count() == len(ODD)


def test_copies_of_a_toxic_text_do_not_make_its_other_words_toxic_but_unseen_endings_count(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in rng.permutation(40)[:30]) + (f" vile{i}" if i % 4 == 0 else "") for i in range(240)]
    texts += ["the harbour lies quiet under morning fog while small boats wait vile0"] * 60
    docs = made_up(spark, texts)
    toxic = (F.col("doc_id") % 4 == 0) | (F.col("doc_id") >= 240)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", toxic.cast("int").alias("toxic")))
    new = made_up(spark, ["the harbour lies quiet under morning fog", "w1 w2 w3 vilest w4"])
    harmless, insulting = (r.score for r in toxicity.find_toxic_passages(new, model).orderBy("doc_id").collect())
    assert harmless < 0.1 < 0.7 <= insulting


def test_segments_match_a_search_over_all_ranges():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.integers(-3, 4, 30).astype(float)
        totals = np.concatenate([[0], np.cumsum(scores)])
        found = toxicity.maximal_segments(totals, np.flatnonzero(scores > 0))
        best = max(totals[b] - totals[a] for a in range(31) for b in range(a, 31))
        assert max([s for *_, s in found], default=0) == best
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def similar_by_brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_near_duplicates_match_brute_force_across_blocks(spark, empty, monkeypatch, broadcast_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(60)]
    texts = list(ODD)
    for _ in range(40):
        copy = list(base)
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            copy[at] = f"new{rng.integers(1000)}"
        texts.append(" ".join(copy))
    found = jaccard_join.link_similar(made_up(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == similar_by_brute_force(texts)
    assert jaccard_join.link_similar(empty).count() == 0


def test_texts_meet_only_where_they_can_be_similar():
    """Texts 1 and 2 share enough under hubs 7 and 9 and meet under 7 alone; 3 shares too little, 4 is too long."""
    hubs = {1: {7: 3, 9: 3}, 2: {7: 3, 9: 3}, 3: {9: 1}, 4: {7: 20, 9: 20}}
    sizes = {1: 100, 2: 110, 3: 100, 4: 400}
    rows = [{"doc_id": t, "set_key": t, "hub": hub, "n_shingles": sizes[t], "component": t, "block": 0,
             "hubs": [{"hub": h, "count": c} for h, c in of.items()]} for t, of in hubs.items() for hub in of]
    found = jaccard_join._may_be_similar(pa.Table.from_pylist(rows)).to_pylist()
    assert sorted((r["doc_id"], r["hub"]) for r in found) == [(1, 7), (2, 7)]


def test_line_field_separates_good_from_bad(spark, odd, empty):
    texts = ["Plain words in a line.\nAnother good line of text." if i % 2 else "### $$$ bad *** line %%%\n&&& more ### of it" for i in range(80)]
    docs = made_up(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    field = line_quality.fit_line_field(docs, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in line_quality.score_quality(docs, field).collect())
    assert line_quality.score_quality(odd, field).where("score between 0 and 1").count() == len(ODD)
    untaught = line_quality.fit_line_field(empty, labels.limit(0))
    assert {r.score for r in line_quality.score_quality(docs, untaught).collect()} == {0.5}


def test_marginals_match_enumeration():
    scores, moves = np.array([0.3, -1.0, 0.7]), np.array([[0.5, -0.2], [0.1, 0.9]])
    weights = {}
    for state in np.ndindex(2, 2, 2):
        weights[state] = np.exp(sum(s for s, on in zip(scores, state) if on) + sum(moves[a, b] for a, b in zip(state, state[1:])))
    expected = [sum(w for s, w in weights.items() if s[i]) / sum(weights.values()) for i in range(3)]
    good, _ = line_quality.forward_backward(scores, np.array([0, 3]), moves)
    assert good == pytest.approx(expected)


def test_secrets_are_found_and_hidden(spark, odd, empty):
    # Invented credentials and harmless look-alikes.
    texts = [f'word token = "{hashlib.sha1(bytes([i])).hexdigest()}" end' if i % 2 else f"see docs/part{i}/file{i}.txt and user.name{i}@mail.example.com" for i in range(60)]
    docs = made_up(spark, texts)
    secrets = secret_scan.find_secrets(docs).where("score >= 0.5")
    assert {r.doc_id for r in secrets.collect()} == set(range(1, 60, 2))
    cleaned = secret_scan.redact(docs, secrets).orderBy("doc_id").collect()
    assert cleaned[1].text == 'word token = "<SECRET>" end' and cleaned[0].text == texts[0]
    assert secret_scan.redact(odd, secret_scan.find_secrets(odd)).count() == len(ODD)
    assert secret_scan.find_secrets(empty).count() == 0


def test_short_and_odd_credentials_are_found_and_hidden(spark):
    # Invented passwords: short, of letters only, and with characters that end other candidates.
    values = ["hunT3r", "QwzXvbKpLmRtYs", "a!b$c%d&e#f", "pass phrase ü 7"]
    texts = [f'the cat said xq{i} password = "{values[i % 4]}" and hunT3rs ran' if i % 2 else
             f"the cat said xq{i} secret: nobody knew, pwd={values[i % 4]}, and hunT3rs ran" for i in range(40)]
    docs = made_up(spark, texts)
    found = secret_scan.find_secrets(docs).where("score >= 0.5")
    assert {(r.doc_id, r.value) for r in found.collect()} == {(i, values[i % 4]) for i in range(40)}
    for row in secret_scan.redact(docs, found).collect():
        before, after = texts[row.doc_id].rsplit(values[row.doc_id % 4], 1) if row.doc_id % 4 else texts[row.doc_id].split(values[0], 1)
        assert row.text == f"{before}<SECRET>{after}"


def test_ordinary_words_come_from_all_texts(spark):
    docs = made_up(spark, ["Plain words"] * 2_500).union(spark.createDataFrame([(i, f"rare{chr(97 + i)} ÉTÉ") for i in range(20)], "doc_id long, text string"))
    assert secret_scan.learn_ordinary_text(docs).words == {"plain", "words", "été", *(f"rare{chr(97 + i)}" for i in range(20))}


def test_assigned_values_end_before_the_next_assignment():
    # Invented credentials.
    text = b'{password:hunter2,api_token:abc} authorization: bearer x.y auth="see token=z1 now" author: ann'
    found = secret_scan.assigned_values(text, 0, len(text))
    assert [text[a:b] for a, b in found] == [b"hunter2", b"abc", b"x.y", b"see", b"z1"]


def test_only_a_values_own_name_makes_it_harmless(spark):
    # Invented credentials and digests.
    value = hashlib.sha1(b"made up").hexdigest()
    befores = ['ann@mail6.example.com token = "', 'commit_hash = "', 'test_token = "', "at commit "]
    findings = spark.createDataFrame([(i, 0, value, b, '" for example') for i, b in enumerate(befores)], secret_scan.FINDING)
    ordinary = secret_scan.OrdinaryText(np.zeros((128, 128)), frozenset())
    cases = secret_scan.clear_cases(secret_scan.with_features(findings, ordinary)).orderBy("doc_id").collect()
    assert [(r.harmless_name, r.label) for r in cases] == [(0, 1), (1, 0), (1, None), (1, 0)]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_ids_equal_the_libraries_ids(spark, odd, empty):
    import sentencepiece
    from tokenizers import Tokenizer

    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in piece_codec.encode_and_decode(odd, model).collect():
        expected = library.encode(ODD[row.doc_id] or "")
        assert row.ids == expected and row.decoded == (library.decode(expected) if expected else "")
    byte_level = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    pieces = packing.tokenise(odd, ranks, end_id=2).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(ODD):
        own = [np.frombuffer(p.tokens, "<u4") for p in pieces if p.doc_id == i]
        assert np.concatenate(own).tolist() == byte_level.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(len(p) == 1024 for p in own[1:])
    assert piece_codec.encode_and_decode(empty, model).count() == 0


def test_packing_places_every_piece_once(spark, empty):
    lengths = np.random.default_rng(3).integers(1, 65, 500).tolist() + [64] * 20 + [1] * 200
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    packed = packing.pack(pieces, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed["doc_id"]) == list(range(len(lengths)))
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all()
    sums = packed.groupby("sequence_id")["length"].sum()
    assert sums.max() <= 64 and len(sums) <= sum(lengths) / 64 * 1.02 + 1
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_best_two_replace_the_smallest():
    assert sorted(packing.fill_sequence({6: 1, 3: 1, 2: 2}, [2, 3, 6], 10)) == [2, 2, 6]


def test_rules_match_plain_python(spark, odd, empty):
    texts = ODD + ["a b c a b c d", "x y\nx y\n\nz $ #", "a a a a"]
    rows = quality_rules.ledger(made_up(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    entries = quality_rules.ledger(odd)
    costs = {r.rule: r.fail for r in quality_rules.ablation(entries).collect()}
    assert costs["too_few_words"] == entries.where("n_words < 50").count()
    assert quality_rules.ledger(empty).count() == 0


def test_nearest_vectors_match_brute_force_when_all_cells_are_visited(spark):
    points = np.random.default_rng(4).normal(size=(300, 6)).round(1)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(300, None), (400, [0.0] * 6), (500, [float("nan")] * 6), (600, [None] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = multi_index.search_nearest(vectors, F.col("vec_id") % 100 == 0, visit_share=10.0).collect()
    for query in (0, 100, 200):
        distance = np.sqrt(((points - points[query])**2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:10]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == order
    assert {r.query_id for r in found} == {0, 100, 200}
    assert multi_index.search_nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_languages_are_told_apart(spark, odd, empty):
    spoken = {"en": "the house and the garden with them", "de": "der schöne garten und das haus nicht"}
    docs = spark.createDataFrame([(i, spoken[lang], lang) for i in range(20) for lang in spoken], "doc_id long, text string, lang string")
    filters = language_id.fit_language_filters(docs)
    asked = made_up(spark, ["With the garden", "NICHT DER GARTEN", "123 ...", None])
    assert [r.lang_pred for r in language_id.identify_language(asked, filters).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert language_id.identify_language(odd, filters).count() == len(ODD)
    untaught = language_id.fit_language_filters(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(asked, untaught).collect()} == {"und"}
