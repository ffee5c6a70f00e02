"""Reading a folder of Parquet files at any depth as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carteira.schemas import HISTORY_SCHEMA
from carteira.sinks.folders import read_small_files


def scan_parquet_recursive(spark: SparkSession, root: str, schema: StructType = HISTORY_SCHEMA) -> DataFrame:
    """Every Parquet file under ``root``, at any depth, read with ``schema``.

    Folder names add no columns, so files laid out by hand and files laid out
    by Spark read the same. A collected history has one small file per index and day.
    """
    return read_small_files(spark, root, schema)


def file_summary(history: DataFrame) -> DataFrame:
    """Per source_file: rows read, summed non-null quantity and rows without a date text."""
    return history.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("theoretical_qty").alias("qty_sum"),
        F.count(F.when(F.col("Data").isNull(), F.lit(1))).alias("null_data"))
