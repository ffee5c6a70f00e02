"""File-source streams over landed snapshot files.

Landing folders are watched with a fixed schema; a checkpoint records which
files were handed to a micro-batch, so a restarted job reads only unseen files.
Batches are written idempotently by batch id, which makes a replayed batch
after a failure overwrite its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carteira.plans.refine import refine_and_publish
from carteira.schemas import HISTORY_SCHEMA
from carteira.sources.tables import read_history


def landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the snapshot rows of files as they land in ``landing``."""
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def refresh_on_arrival(spark: SparkSession, landing: str, checkpoint: str, table: str, table_path: str,
                       runs_path: str, quality_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Re-run the refine over the whole landed history whenever files arrive.

    A micro-batch only signals that something landed: the refine always reads
    everything in ``landing``, so a late file of an older date produces no
    output of its own but can become an index's previous date. Each run
    publishes by replacing its index dates in ``table`` and records the rows it
    published under ``runs_path/batch_id=<id>``. The query processes what is
    available and stops; start it again to pick up later files.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        history = read_history(spark, landing)
        result = refine_and_publish(spark, history, table, table_path, quality_path,
                                    context=f"refresh_batch_{batch_id}")
        result.published.write.mode("overwrite").parquet(f"{runs_path}/batch_id={batch_id}")

    return (landed_files(spark, landing, max_files_per_trigger).select("source_file").writeStream
            .foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def last_run(spark: SparkSession, runs_path: str) -> DataFrame:
    """The rows published by the newest run recorded under ``runs_path``."""
    runs = spark.read.parquet(runs_path)
    newest = runs.agg(F.max("batch_id").alias("batch_id"))
    return runs.join(newest, "batch_id", "left_semi").drop("batch_id")


def track_processed_files(spark: SparkSession, landing: str, checkpoint: str, tracking_path: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record, per micro-batch, which stored files it contained and their rows.

    The checkpoint makes every landed file reach exactly one batch across stops
    and restarts; each batch's record is written under its batch id, so a batch
    replayed after a failure replaces its own record.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{tracking_path}/batch_id={batch_id}"))

    return (landed_files(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(record).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def processed_files_report(spark: SparkSession, tracking_path: str) -> DataFrame:
    """Per source_file: the micro-batches that contained it and its rows."""
    return (spark.read.parquet(tracking_path).groupBy("source_file")
            .agg(F.count_distinct("batch_id").alias("times_processed"), F.sum("rows").alias("rows")))
