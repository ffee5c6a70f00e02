"""Language identification with one Bloom filter per language, stored bit-sliced.

Each language has a Bloom filter of its typical n-grams. The filters lie side by
side: position p of the table holds one bit per language, so reading the
positions of an n-gram and combining them with AND gives the set of all
languages that contain it, in one step. Counting those bits over a text gives
the number of its n-grams known to each language; the share that a filter
accepts by mistake is known from its filling and is subtracted. The language
with the most n-grams left decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.samples import bounded_sample
from carteira.llm.text_arrays import Texts, slices
from carteira.session import shared_dir

UNDETERMINED = "und"
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass(frozen=True)
class LanguageFilters:
    """``table[w, p]`` holds at position p the bits of languages 64w to 64w + 63, in the order of ``languages``."""

    languages: list[str]
    table: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Per language, the chance that an n-gram it lacks passes its filter."""
        return np.array([np.mean((self.table[i // 64] >> np.uint64(i % 64)) & np.uint64(1) == 1)
                         for i in range(len(self.languages))]) ** len(_MULTIPLIERS)


def positions(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The filter positions of each n-gram, one array per hash function; ``size`` is a power of two."""
    shift = np.uint32(32 - (size.bit_length() - 1))
    for multiplier in _MULTIPLIERS:
        mixed = grams * np.uint32(multiplier)
        yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift


def byte_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes as a number, and per text the range of its n-grams; none spans two texts."""
    data = texts.data.astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    sizes = np.maximum(np.diff(texts.offsets) - 3, 0)
    inside = np.ones(len(data), dtype=bool)
    for back in (1, 2, 3):
        ends = texts.offsets[1:] - back
        inside[ends[ends >= texts.offsets[:-1]]] = False
    return grams[inside[:len(grams)]], np.concatenate([[0], np.cumsum(sizes)])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            column = pc.utf8_lower(pc.filter(batch.column("text"), pc.equal(batch.column("lang"), lang)))
            for texts in slices(column):
                grams, counts = np.unique(byte_grams(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def fit_language_filters(docs: DataFrame, size: int = 1 << 20, typical: float = 0.2, least_count: int = 3,
                         max_texts: int = 20_000) -> LanguageFilters:
    """Learn from rows with ``text`` and non-null ``lang``; about ``max_texts`` of them, chosen by a hash of doc_id.

    An n-gram belongs to a language when it occurs at least ``least_count`` times there, with a share of the
    language's n-grams of at least ``typical`` times its share in the language that uses it most. Without labelled
    text there are no languages, and every text is undetermined.
    """
    known = bounded_sample(docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
                           .select("doc_id", "text", "lang"), max_texts)
    counts = known.select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long")
    shared_dir(docs.sparkSession)
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    # One number per language. A broadcast join by text would take the driver at least 64 MB, however few there are.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()
    if not totals:
        return LanguageFilters([], np.zeros((1, size), dtype=np.uint64))
    total = F.create_map(*(F.lit(value) for row in totals for value in row))[F.col("lang")]
    typical_grams = (counts.withColumn("share", F.col("n") / total)
                     .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
                     .where((F.col("n") >= least_count) & (F.col("share") >= typical * F.col("most"))))
    # Bounded by the sample: its texts have at most as many n-grams as bytes.
    rows = typical_grams.select("lang", "gram").toArrow().to_pandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((max(1, -(-len(languages) // 64)), size), dtype=np.uint64)
    for i, lang in enumerate(languages):
        grams = rows["gram"][rows["lang"] == lang].to_numpy(np.int64).astype(np.uint32)
        for at in positions(grams, size):
            table[i // 64, at] |= np.uint64(1 << (i % 64))
    return LanguageFilters(languages, table)


def count_known(texts: Texts, filters: LanguageFilters) -> np.ndarray:
    """Per text and language, the n-grams that the language contains, corrected for false positives."""
    grams, bounds = byte_grams(texts)
    found = np.zeros((len(texts), len(filters.languages)))
    places = list(positions(grams, filters.table.shape[1]))
    for word in range(len(filters.table)):
        sets = filters.table[word][places[0]]
        for at in places[1:]:
            sets &= filters.table[word][at]
        for i in range(64 * word, min(64 * word + 64, len(filters.languages))):
            passed = np.concatenate([[0], np.cumsum((sets >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
            found[:, i] = passed[bounds[1:]] - passed[bounds[:-1]]
    wrong = filters.false_positive_rates()
    return np.maximum(0.0, (found - np.diff(bounds)[:, None] * wrong) / np.maximum(1 - wrong, 1e-9))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the best language's count as a share of the two best counts, so 0.5 is a tie; ties go to the
    first language in alphabetical order. A text that is null or has no letter is "und" with score 0. A text with
    letters but without any known n-gram gets the first language, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            column = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = [], []
            for texts in slices(pc.utf8_lower(column)):
                if not filters.languages:
                    names += [UNDETERMINED] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                known = count_known(texts, filters)
                best = known.argmax(axis=1)
                ranked = np.sort(np.concatenate([known, np.zeros((len(texts), 1))], axis=1), axis=1)
                score = ranked[:, -1] / np.maximum(ranked[:, -1] + ranked[:, -2], 1e-9)
                for i in range(len(texts)):
                    found = letters[texts.first + i]
                    names.append(filters.languages[best[i]] if found else UNDETERMINED)
                    scores.append(float(score[i]) if found else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
