"""Prefix hashes against plain string comparison, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest

from carteira.llm.prefix_hashes import KEPT, PrefixHashes, compare_texts, fingerprints, likeness


def test_spans_and_common_extensions_equal_string_comparison():
    chance = random.Random(5)
    text = "".join(chance.choice("ab\0é😀") for _ in range(400)) * 2
    hashes = PrefixHashes(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    starts = np.array([chance.randrange(len(text)) for _ in range(2000)])
    ends = np.minimum(starts + np.array([chance.randrange(5) for _ in starts]), len(text))
    by_hash = {}
    for start, end, value in zip(starts, ends, hashes.spans(starts, ends)):
        assert by_hash.setdefault(int(value), text[start:end]) == text[start:end]
    assert len(by_hash) == len({text[s:e] for s, e in zip(starts, ends)})

    others = starts[::-1].copy()
    limits = len(text) - np.maximum(starts, others)
    for a, b, limit, found in zip(starts, others, limits, hashes.common_extensions(starts, others, limits)):
        expected = next((i for i in range(limit) if text[a + i] != text[b + i]), limit)
        assert found == expected


def test_likeness_follows_the_share_of_equal_text(spark):
    chance = random.Random(6)
    text = "".join(chance.choice("abcdefghij ") for _ in range(9000))
    other = "".join(chance.choice("abcdefghij ") for _ in range(9000))
    versions = [text, text[:6000] + other[:3000], "new start " + text, text[:3000] + "x" + text[3001:], other, "", None]
    rows = spark.createDataFrame([(i, text, v) for i, v in enumerate(versions)], "doc_id long, text string, version string")
    found = compare_texts(rows, "text", ["version"]).orderBy("doc_id").collect()
    for row, expected in zip(found, [1, 2 / 3, 1, 1, 0, 0, 0]):
        assert row.version_likeness == pytest.approx(expected, abs=0.15)
    assert [r.version_same_start for r in found] == [len(os.path.commonprefix([text, v or ""])) for v in versions]
    assert len({r.text_fingerprint for r in found}) == 1 and found[0].version_fingerprint == found[0].text_fingerprint


def test_short_texts_compare_exactly():
    pairs = [("abcdef", "abcxyz"), ("a", "a"), ("", ""), ("", "a"), ("one", "onx")]
    for first, second in pairs:
        spans = [{t[max(0, e - 16):e] for e in range(1, len(t) + 1)} for t in (first, second)]
        total = len(spans[0]) + len(spans[1])
        expected = 2 * len(spans[0] & spans[1]) / total if total else 1.0
        assert likeness(*map(_fingerprint, (first, second))) == pytest.approx(expected)


def _fingerprint(text):
    return fingerprints(PrefixHashes(np.frombuffer(text.encode("utf-32-le"), np.uint32)), np.array([0, len(text)]))[0]


def test_odd_rows_and_clashing_columns(spark):
    odd = [(1, None, "kept", 1), (1, None, "kept", 1), (2, "", "kept", 1), (3, "same " * 50_000, "kept", 1), (None, "x", None, None)]
    rows = spark.createDataFrame(odd, "doc_id long, text string, note string, text_fingerprint int")
    found = compare_texts(rows)
    assert found.columns == ["doc_id", "note", "text_fingerprint"] and found.count() == len(odd)
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[1].text_fingerprint == by_id[2].text_fingerprint == ""
    assert 0 < len(by_id[3].text_fingerprint) <= 10 * KEPT and by_id[3].note == "kept"
    assert compare_texts(rows.limit(0)).count() == 0
