"""Secrets in texts, with a random forest that removes false positives.

A scan finds every run of characters that could be a credential, and every value
assigned to the name of one, however short. Most are harmless: paths, addresses, numbers, long words. A random forest tells them
apart by length, how usual their character transitions are, how much of them is
dictionary words, whether they look like a path, and the words around them. It
is trained on labelled findings. Where nobody has labelled any, clear cases in
the texts themselves serve as labels: see :func:`clear_cases`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.samples import bounded_sample
from carteira.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, find_words, slices

LEAST_LENGTH = 12
_CONTEXT = 32
# Bytes that end a candidate: all but letters, digits and what credentials, paths and addresses are written with.
NOT_CANDIDATE = np.array([not (b < 0x80 and (chr(b).isalnum() or chr(b) in "+/_-.~@")) for b in range(256)])
# Words that name a credential, and words that name a harmless value of the same look.
_CREDENTIALS = r"(?:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz]))|bearer)"
SECRET_NAMES = re.compile(f"(?i){_CREDENTIALS}")
HARMLESS_NAMES = re.compile(
    r"(?i)(?<![a-z])(sha-?\d*|md5|digest|checksum|commit|revision|uuid|hash|version|example|dummy|test)(?![a-z])")
# The word that names a value: the last one before it, or before its assignment.
OWN_NAME = re.compile(r"([\w-]+)[\"'`\])]*\s*(?:[:=]+>?\s*)?[\"'`]?$")
ASSIGNMENT = re.compile(r"(?i)[:=]>?\s*(?:(?:bearer|basic)\s+)?[\"'`]*$")
# In lower-case bytes, a credential's name and the value assigned to it: in quotes, or (the last group) where it begins.
_ASSIGNED = re.compile(
    _CREDENTIALS.encode() + rb"[\w.-]{0,40}[\"'`\])]{0,2}\s*[:=]+>?\s*(?:(?:bearer|basic)\s+)?"
    rb"(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|[\"'`]*(?=[^\s\"'`])())")
_SPACE = re.compile(rb"\s")
_NAME_BYTES = b"abcdefghijklmnopqrstuvwxyz0123456789_-"
# Lower-case letters and digits; all other bytes become spaces.
_WORD_BYTES = np.where(NOT_ALPHANUMERIC, 32, LOWER).astype(np.uint8)
# Distinct words that a task gathers before it passes their counts on.
_FLUSH_WORDS = 200_000
FEATURES = ("length", "transitions", "dictionary", "path", "digits", "letters_to_digits", "distinct", "secret_name",
            "harmless_name", "assigned", "quoted", "word")
FINDING = "doc_id long, start long, value string, before string, after string"


@dataclass(frozen=True)
class OrdinaryText:
    """What words of the corpus look like: log-probabilities of character transitions, and frequent words."""

    transitions: np.ndarray
    words: frozenset[str]


def assigned_values(data: bytes, first: int, last: int) -> list[tuple[int, int]]:
    """Where the values assigned to names of credentials are in one text, ``data[first:last]`` in lower case.

    A value without quotes ends at white space, less closing punctuation. A value that holds another such assignment
    ends before it.
    """
    found: list[tuple[int, int]] = []
    at = solid = first

    def add(a: int, b: int) -> None:
        while b > a and data[b - 1] in b" \t,;)]}>\"'`":
            b -= 1
        if a < b:
            found.append((a, b))

    while match := _ASSIGNED.search(data, at, last):
        a, b = match.span(match.lastindex)
        if found and match.start() < found[-1][1]:
            outer, cut = found.pop()[0], match.start()
            while cut > outer and data[cut - 1] in _NAME_BYTES:
                cut -= 1
            add(outer, cut)
        if match.lastindex < 4:
            found.append((a, b))
        else:
            if a >= solid:
                space = _SPACE.search(data, a, last)
                solid = space.start() if space else last
            add(a, solid)
        at = a
    return found


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every whole text: ``doc_id``, ``start`` (in UTF-8 bytes), ``value`` and the text around it.

    A candidate is a run of at least 12 characters with a digit, or any value assigned to the name of a credential. A
    run inside such a value counts by itself only where the value has white space. A null or empty text has none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for texts in slices(batch.column("text")):
                runs = find_words(texts, NOT_CANDIDATE)
                digits = np.concatenate([[0], np.cumsum((texts.data >= 48) & (texts.data < 58), dtype=np.int32)])
                likely = (runs.ends - runs.starts >= LEAST_LENGTH) & (digits[runs.ends] > digits[runs.starts])
                lower, bounds = LOWER[texts.data].tobytes(), texts.offsets.tolist()
                values = [v for first, last in zip(bounds, bounds[1:]) for v in assigned_values(lower, first, last)]
                starts, ends = runs.starts[likely], runs.ends[likely]
                if values:
                    begin, end = np.array(values).T
                    spaced = np.array([bool(_SPACE.search(lower, a, b)) for a, b in values])
                    at = np.searchsorted(begin, starts, side="right") - 1
                    own = (at < 0) | (ends > end[at]) | spaced[at]
                    starts, ends = np.append(starts[own], begin), np.append(ends[own], end)
                owner = np.searchsorted(texts.offsets, starts, side="right") - 1
                for row, a, b in zip(owner, starts, ends):
                    first, last = texts.offsets[row], texts.offsets[row + 1]
                    parts = (texts.data[x:y].tobytes().decode("utf-8", "ignore")
                             for x, y in ((a, b), (max(first, a - _CONTEXT), a), (b, min(last, b + _CONTEXT))))
                    rows.append((ids[texts.first + int(row)].as_py(), int(a - first), *parts))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "start", "value", "before", "after"])

    return docs.select("doc_id", "text").mapInArrow(scan, FINDING)


def learn_ordinary_text(docs: DataFrame, max_words: int = 20_000) -> OrdinaryText:
    """Character transitions and the ``max_words`` most frequent words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(w.decode("utf-8", "ignore").lower(), n) for w, n in words.items()]
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for texts in slices(batch.column("text")):
                letters = _WORD_BYTES[texts.data].tobytes()
                for first, last in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
                    words.update(letters[first:last].split())
                if len(words) > _FLUSH_WORDS:
                    yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.where(~F.col("word").rlike("[0-9]")).orderBy(F.desc("n"), "word").limit(max_words).collect()
    pairs = np.ones((128, 128))
    for row in rows:
        letters = np.minimum(np.frombuffer(row["word"].encode("utf-8"), np.uint8), 127)
        np.add.at(pairs, (letters[:-1], letters[1:]), row["n"])
    return OrdinaryText(np.log(pairs / pairs.sum(axis=1, keepdims=True)),
                        frozenset(r["word"] for r in rows))


def covered_letters(value: str, words: frozenset[str]) -> float:
    """The share of a candidate that is made of dictionary words, taking the longest word at each place."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(min(16, len(value) - at), 3, -1) if value[at:at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / max(1, len(value))


def describe(value: str, before: str, after: str, ordinary: OrdinaryText) -> tuple[float, ...]:
    """The features of one finding, in the order of :data:`FEATURES`."""
    letters = np.minimum(np.frombuffer(value.lower().encode("utf-8"), np.uint8), 127)
    digit = (letters >= 48) & (letters < 58)
    name = OWN_NAME.search(before)
    return (float(len(value)), float(ordinary.transitions[letters[:-1], letters[1:]].mean()) if len(letters) > 1 else 0.0,
            covered_letters(value, ordinary.words), float(sum(value.count(c) for c in "/.@")), float(digit.mean()),
            float((digit[1:] != digit[:-1]).mean()) if len(digit) > 1 else 0.0, len(set(value)) / len(value),
            float(bool(SECRET_NAMES.search(before))), float(bool(name and HARMLESS_NAMES.search(name[1]))),
            float(bool(ASSIGNMENT.search(before))), float(before[-1:] in {'"', "'", "`"}),
            float(value.lower().strip(".!?-_") in ordinary.words))


def with_features(findings: DataFrame, ordinary: OrdinaryText) -> DataFrame:
    """Add the features of each finding as double columns."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(*texts, ordinary) for texts in zip(*(batch.column(c).to_pylist() for c in ("value", "before", "after")))]
            columns = np.array(rows, np.float64).reshape(len(rows), len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *FEATURES])

    names = ", ".join(f"{name} double" for name in FEATURES)
    return findings.mapInArrow(add, f"{FINDING}, {names}")


def clear_cases(findings: DataFrame) -> DataFrame:
    """Label the findings that are clear: 1 where a value is assigned to the name of a credential; 0 for addresses,
    paths, plain numbers, values of few different characters and those with a harmless name. Findings of which both
    or neither is true get no label and are left to the forest. A frequent word without quotes is 0 after any name:
    "the secret: nobody knew"."""
    harmless = (F.col("value").rlike(r"@|^[0-9.+/_-]+$|/.*/|\.[a-z]{2,4}$") | (F.col("distinct") < 0.15)
                | (F.col("harmless_name") == 1))
    secret = (F.col("secret_name") == 1) & (F.col("assigned") == 1)
    prose = (F.col("word") == 1) & (F.col("quoted") == 0)
    return findings.withColumn("label", F.when(prose, 0.0).when(harmless & ~secret, 0.0).when(secret & ~harmless, 1.0))


def judge(findings: DataFrame, labelled: DataFrame, trees: int = 30, max_labelled: int = 50_000) -> DataFrame:
    """Add ``score`` to findings with features: the forest's probability that a finding is a secret.

    ``labelled`` has the features and ``label`` (1 secret, 0 not); about ``max_labelled`` rows are used. With labels
    of one kind only there is nothing to tell apart: every finding then has that label as its score, and 0 without any.
    """
    known = bounded_sample(labelled.where(F.col("label").isin(0.0, 1.0)), max_labelled)
    kinds = known.agg(F.min("label").alias("least"), F.max("label").alias("most")).first()
    if kinds["least"] == kinds["most"]:
        return findings.withColumn("score", F.lit(float(kinds["most"] or 0.0)))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability",
                                    numTrees=trees, maxDepth=6, seed=7, featureSubsetStrategy="sqrt")
    judged = forest.fit(vector.transform(known)).transform(vector.transform(findings))
    return judged.withColumn("score", vector_to_array("_probability")[1]).select(*findings.columns, "score")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` with ``score``; at 0.5 and above a finding counts as a secret.

    ``labelled`` holds findings (:data:`FINDING`) with a ``label``; without it, clear cases among the findings
    serve instead. Returns ``doc_id``, ``start``, ``value`` and ``score``.
    """
    ordinary = learn_ordinary_text(docs)
    findings = with_features(find_candidates(docs), ordinary).checkpoint()
    if labelled is None:
        examples = clear_cases(findings)
    else:
        own = labelled.select("doc_id", "start", "value", "before", "after")
        examples = with_features(own, ordinary).join(labelled.select("doc_id", "start", "value", "label"),
                                                     ["doc_id", "start", "value"])
    return judge(findings, examples).select("doc_id", "start", "value", "score")


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "<SECRET>") -> DataFrame:
    """``docs`` with every finding of ``secrets`` (doc_id, start, value) replaced by ``mark``; other columns stay.

    Values of at least 12 characters are replaced wherever else they are in the text, too. Shorter ones can be
    ordinary words, and are replaced only where they were found.
    """
    def hide(text: str | None, found: list | None) -> str | None:
        if not text or not found:
            return text
        data, parts, at = text.encode("utf-8"), [], 0
        for start, value in sorted(((f["start"], f["value"].encode("utf-8")) for f in found), key=lambda f: (f[0], -len(f[1]))):
            if data[start:start + len(value)] != value:
                continue
            if start >= at:
                parts += [data[at:start], mark.encode("utf-8")]
            at = max(at, start + len(value))
        text = b"".join([*parts, data[at:]]).decode("utf-8", "ignore")
        for value in sorted({f["value"] for f in found if len(f["value"]) >= LEAST_LENGTH}, key=len, reverse=True):
            text = text.replace(value, mark)
        return text

    found = secrets.groupBy("doc_id").agg(F.collect_set(F.struct("start", "value")).alias("_found"))
    cleaned = F.udf(hide, "string", useArrow=True)("text", "_found")
    return docs.join(found, "doc_id", "left").withColumn("text", cleaned).select(*docs.columns)
