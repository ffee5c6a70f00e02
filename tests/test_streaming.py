import datetime as dt
import uuid

from pyspark.sql import functions as F

from carteira.operators.snapshots import snapshot_delta
from carteira.streaming.arrivals import last_run, processed_files_report, refresh_on_arrival, track_processed_files
from tests.history_rows import GOLDEN, GOLDEN_DELTA, history_df


def land(df, landing):
    df.repartition("source_file").write.mode("append").parquet(landing)


def test_each_file_is_processed_once_across_restarts(spark, tmp_path):
    landing, ck, tracking = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "tracking")
    history = history_df(spark, GOLDEN)
    days = sorted({r[0] for r in history.select("snapshot_date").distinct().collect()})
    for day in days:
        land(history.where(F.col("snapshot_date") == day), landing)
        track_processed_files(spark, landing, ck, tracking, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new hands no file to processing again.
    track_processed_files(spark, landing, ck, tracking).awaitTermination()
    report = {r["source_file"]: (r["times_processed"], r["rows"]) for r in processed_files_report(spark, tracking).collect()}
    expected = {r["source_file"]: (1, r["count"]) for r in history.groupBy("source_file").count().collect()}
    assert report == expected


def test_refresh_recomputes_over_everything_landed(spark, tmp_path):
    work = str(tmp_path)
    table = f"r_{uuid.uuid4().hex[:10]}"
    history = history_df(spark, GOLDEN)

    def run():
        refresh_on_arrival(spark, f"{work}/landing", f"{work}/ck", table, f"{work}/refined", f"{work}/runs").awaitTermination()

    land(history.where(F.col("snapshot_date") < dt.date(2025, 3, 10)), f"{work}/landing")
    run()
    assert {r["Data"] for r in last_run(spark, f"{work}/runs").collect()} == {"07-03-2025"}
    land(history.where(F.col("snapshot_date") >= dt.date(2025, 3, 10)), f"{work}/landing")
    run()
    assert {tuple(r) for r in last_run(spark, f"{work}/runs").collect()} == GOLDEN_DELTA
    # A late file of an older date is compared with, never published on its own.
    late = history_df(spark, [("01-01-2025", "ALFA3", "ALFA", "Energia", 7)])
    land(late, f"{work}/landing")
    run()
    assert {tuple(r) for r in last_run(spark, f"{work}/runs").collect()} == GOLDEN_DELTA
    published = spark.table(table)
    assert published.where(F.col("Data") == "10-03-2025").count() == len(GOLDEN_DELTA)
    assert published.where(F.col("Data") == "01-01-2025").count() == 0
    assert {tuple(r) for r in snapshot_delta(history.unionByName(late)).collect()} == GOLDEN_DELTA
