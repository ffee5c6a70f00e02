"""A feed of composition changes: what entered, left or changed quantity each time a newer snapshot lands.

The outcome depends on when snapshots landed, not on the order or the batches in which their rows are read. So a row
that is read late can change what was told before. Each batch therefore publishes the whole comparison of every
snapshot that it affects, and a snapshot's newest comparison replaces its earlier ones.

Two folders under the feed's path hold one folder per batch: ``seen`` has the quantities that the batch brought, and
``events`` what it publishes. A batch that is run again after a failure overwrites its own folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carteira.operators.joins import join_small
from carteira.session import shared_dir
from carteira.streaming.arrivals import landed_files

SNAPSHOT = ["index_code", "snapshot_date"]
# Marks a snapshot as compared, also when nothing differs or when it no longer counts.
COMPARED = "compared"
_SEEN = "index_code string, snapshot_date date, ticker string, quantity long, landed timestamp, batch_id long"
_EVENTS = ("index_code string, snapshot_date date, ticker string, event string, previous_quantity long, quantity long, "
           "batch_id long")


def with_previous(snapshots: DataFrame, landed: str) -> DataFrame:
    """The snapshots that count, each with ``previous_date``, the index's next older one that counts.

    A snapshot counts if it landed, at the time in column ``landed``, before all newer ones of its index. Null times
    stand for snapshots that have not landed. An index has one snapshot a day, so the windows stay short.
    """
    newer = Window.partitionBy("index_code").orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    counting = (snapshots.where(F.col(landed).isNotNull()).withColumn("until", F.min(landed).over(newer))
                .where(F.col("until").isNull() | (F.col(landed) < F.col("until"))))
    by_date = Window.partitionBy("index_code").orderBy("snapshot_date")
    return counting.select(*SNAPSHOT, F.lag("snapshot_date").over(by_date).alias("previous_date"))


def affected_snapshots(seen: DataFrame, batch_id: int) -> DataFrame:
    """Snapshots whose comparison batch ``batch_id`` changes: ``counts``, and ``previous_date`` to compare with.

    Those are the snapshots with new rows, those compared with one that has new rows, and those that start or cease to
    count or get another predecessor.
    """
    new = F.col("batch_id") == batch_id
    landings = seen.groupBy(*SNAPSHOT).agg(
        F.min("landed").alias("landed"), F.min(F.when(~new, F.col("landed"))).alias("landed_before"),
        F.max(new).alias("touched"))
    landings = landings.withColumn("concerned", F.max("touched").over(Window.partitionBy("index_code"))).where("concerned")
    now = with_previous(landings, "landed").withColumn("counts", F.lit(True))
    before = with_previous(landings, "landed_before").select(
        *SNAPSHOT, F.col("previous_date").alias("date_before"), F.lit(True).alias("counted"))
    touched = landings.where("touched").select(*SNAPSHOT)
    previous_touched = touched.select("index_code", F.col("snapshot_date").alias("previous_date"), F.lit(True).alias("by_previous"))
    both = (now.join(before, SNAPSHOT, "full").join(touched.withColumn("by_own", F.lit(True)), SNAPSHOT, "left")
            .join(previous_touched, ["index_code", "previous_date"], "left"))
    changed = F.coalesce("by_own", "by_previous", F.lit(False)) | ~F.col("counts").eqNullSafe(F.col("counted"))
    return both.where(changed | ~F.col("previous_date").eqNullSafe(F.col("date_before"))).select(
        *SNAPSHOT, "previous_date", F.coalesce("counts", F.lit(False)).alias("counts"))


def compare_snapshots(seen: DataFrame, pairs: DataFrame) -> DataFrame:
    """The tickers that differ between each snapshot of ``pairs`` and the one at its ``previous_date``, if any."""
    sides = F.inline(F.array(F.struct(F.col("snapshot_date").alias("on"), F.lit(True).alias("newer")),
                             F.struct(F.col("previous_date").alias("on"), F.lit(False).alias("newer"))))
    roles = pairs.select("index_code", F.col("snapshot_date").alias("compared_date"), "previous_date", "snapshot_date").select(
        "index_code", "compared_date", sides).where("on IS NOT NULL").withColumnRenamed("on", "snapshot_date")
    rows = join_small(seen.select(*SNAPSHOT, "ticker", "quantity"), roles, SNAPSHOT, prune="snapshot_date")
    newer = F.col("newer")
    tickers = rows.groupBy("index_code", F.col("compared_date").alias("snapshot_date"), "ticker").agg(
        F.max(newer).alias("is_in"), F.max(~newer).alias("was_in"),
        F.max(F.when(~newer, F.col("quantity"))).alias("previous_quantity"),
        F.max(F.when(newer, F.col("quantity"))).alias("quantity"))
    event = (F.when(~F.col("was_in"), "entered").when(~F.col("is_in"), "left")
             .when(~F.col("quantity").eqNullSafe(F.col("previous_quantity")), "changed"))
    return tickers.select(*SNAPSHOT, "ticker", event.alias("event"), "previous_quantity", "quantity").where("event IS NOT NULL")


def publish_changes(spark: SparkSession, landing: str, checkpoint: str, feed: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Compare newly landed snapshots with their predecessors and add the events to ``feed``.

    The query processes what is available and stops; start it again to pick up later files. Rows without a ticker are
    left out. A ticker's quantity is its greatest in the snapshot, so repeated rows change nothing.
    """
    shared_dir(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("ticker IS NOT NULL").groupBy(*SNAPSHOT, "ticker").agg(
            F.max("theoretical_qty").alias("quantity"), F.min("loaded_at").alias("landed"))
        new.write.mode("overwrite").parquet(f"{feed}/seen/batch_id={batch_id}")
        seen = batch.sparkSession.read.schema(_SEEN).parquet(f"{feed}/seen").where(F.col("batch_id") <= batch_id)
        affected = affected_snapshots(seen, batch_id).checkpoint()
        marks = affected.select(*SNAPSHOT, F.lit(COMPARED).alias("event"))
        events = compare_snapshots(seen, affected.where("counts")).unionByName(marks, allowMissingColumns=True)
        events.write.mode("overwrite").parquet(f"{feed}/events/batch_id={batch_id}")

    return (landed_files(spark, landing, max_files_per_trigger).writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_changes(spark: SparkSession, feed: str) -> DataFrame:
    """The events as they stand: of every snapshot those of its newest comparison.

    ``event`` is entered, left or changed. Applying an index's events by date gives its newest composition.
    """
    events = spark.read.schema(_EVENTS).parquet(f"{feed}/events")
    newest = events.where(F.col("event") == COMPARED).groupBy(*SNAPSHOT).agg(F.max("batch_id").alias("batch_id"))
    return join_small(events.where(F.col("event") != COMPARED), newest, [*SNAPSHOT, "batch_id"], "left_semi").drop("batch_id")
