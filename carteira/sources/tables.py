"""Readers with fixed schemas for the pipeline's three tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.schemas import HISTORY_SCHEMA, INDEX_PAGES_SCHEMA, REFINED_COLUMNS, REFINED_SCHEMA


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame read in fewer partitions than the cluster has cores.

    A small file is one row group and so one task; work that is heavy per row,
    such as parsing pages, is then spread round-robin over every core. Input
    already split at least that finely is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Captured pages: one row per page of the code or sector view that was read."""
    return spark.read.schema(INDEX_PAGES_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot history, with its fixed thirteen-column schema."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_refined(spark: SparkSession, path: str) -> DataFrame:
    """A published refined table stored as Parquet, with the refined schema.

    Partition folders (``Data=``/``empresa=``) are read back as text columns
    because the schema is given, so ``007`` stays ``007`` and dates stay
    ``dd-MM-yyyy`` text.
    """
    return spark.read.schema(REFINED_SCHEMA).parquet(path).select(*REFINED_COLUMNS)
