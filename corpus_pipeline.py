"""From raw documents to packed training sequences, in five stages.

Each stage works on everything that the one before it kept. All but the last
return documents with their own columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import jaccard_join, jobs, language_id, quality_rules, secret_scan
from carteira.session import run_dir

# The least share that the best language must have of the two best ones.
LEAST_LANGUAGE_SCORE = 0.52


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current policy of the quality rules rejects."""
    kept = quality_rules.ledger(docs).where(quality_rules.passes()).select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    found = language_id.identify_language(docs, language_id.fit_language_filters(docs))
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return docs.join(found.where(clear).select("doc_id").distinct(), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    first = jaccard_join.link_similar(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first.distinct(), "doc_id", "left_semi")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs).where("score >= 0.5"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 1,024 tokens."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is written as Parquet and read again by the next."""
    folder = run_dir(spark, "corpus-pipeline")

    def apply(docs: DataFrame, stage: tuple[int, tuple]) -> DataFrame:
        number, (_, function) = stage
        path = f"{folder}/{number}"
        function(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(apply, enumerate(STAGES), jobs.read_documents(spark, sf_dir))
