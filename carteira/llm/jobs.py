"""Runnable jobs over the text tables: each takes a session and the folder holding them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import (
    jaccard_join, language_id, line_quality, multi_index, ngram_model, packing, piece_codec, quality_rules,
    secret_scan, toxicity,
)
from carteira.llm.samples import id_remainder
from carteira.sources.tables import table_path


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def read_labels(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "labels"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_prediction(scored: DataFrame, least: float) -> DataFrame:
    """Mark held-out rows (a third by a hash of doc_id) and predict 1 from score ``least`` on."""
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in ("doc_id", "score")])


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages, learnt from two thirds of the labels."""
    docs = read_documents(spark, tables)
    model = toxicity.fit_toxicity(docs, read_labels(spark, tables).where(id_remainder(3) != 1))
    return with_prediction(toxicity.find_toxic_passages(docs, model), 0.7)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document from its lines, learnt from two thirds of the labels."""
    docs = read_documents(spark, tables)
    field = line_quality.fit_line_field(docs, read_labels(spark, tables).where(id_remainder(3) != 1))
    return with_prediction(line_quality.score_quality(docs, field), 0.5)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those whose language is known."""
    docs = read_documents(spark, tables)
    filters = language_id.fit_language_filters(docs.where(id_remainder(3) != 1))
    found = language_id.identify_language(docs, filters)
    return found.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    entries = quality_rules.ledger(read_documents(spark, tables))
    base_failed = ~quality_rules.passes("base")
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed.alias("base_failed"), quality_rules.passes().alias("kept"), "n_lines", "failed")


def encoded_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    encoded = piece_codec.encode_and_decode(read_documents(spark, tables), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of ``docs`` in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.tokenise(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into as few training sequences as possible."""
    return packed_pieces(read_documents(spark, tables))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of every document under a bigram model of six sevenths of them."""
    docs = read_documents(spark, tables)
    model = ngram_model.train(docs.where(id_remainder(7) != 2))
    scored = ngram_model.score_texts(docs, model)
    return scored.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.link_similar(read_documents(spark, tables))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return multi_index.search_nearest(vectors, F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every candidate credential in the documents, masked, with its score and verdict."""
    found = secret_scan.find_secrets(read_documents(spark, tables))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                        "score", (F.col("score") >= 0.5).alias("is_secret"))
