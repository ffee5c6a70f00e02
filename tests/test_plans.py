"""The physical plans are the ones a large cluster needs."""

import re

from carteira.operators import html_tables
from carteira.operators.refined import top_movers
from carteira.operators.snapshots import snapshot_delta
from carteira.sources import read_history, read_index_pages, read_refined, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_delta_reads_only_the_columns_it_needs(spark, sf001):
    text = plan(snapshot_delta(read_history(spark, table_path(sf001, "holding_snapshots"))))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", text))
    assert schemas == {"struct<index_code:string,company:string,theoretical_qty:bigint,Data:string,Setor:string>"}


def test_delta_stays_in_the_jvm_and_broadcasts_the_date_table(spark, sf001):
    df = snapshot_delta(read_history(spark, table_path(sf001, "holding_snapshots")))
    text = final_plan(df)
    assert "EvalPython" not in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # Rows are aggregated map-side before the one shuffle on the group keys.
    assert text.count("HashAggregate") >= 2


def test_page_parsing_stays_in_the_jvm(spark, sf001):
    pages = read_index_pages(spark, table_path(sf001, "index_pages"))
    for df in (html_tables.page_coverage(pages), html_tables.quantity_cells(pages)):
        assert "EvalPython" not in plan(df) and "PythonUDF" not in plan(df)


def test_top_movers_limits_groups_before_the_shuffle(spark, sf001):
    text = plan(top_movers(read_refined(spark, table_path(sf001, "refined_totals"))))
    assert "WindowGroupLimit" in text


def test_a_second_run_sees_files_that_landed_since(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from carteira.schemas import HISTORY_COLUMNS

    def land(day: dt.date) -> None:
        """Write one snapshot row, invented for the test, without Spark's knowledge."""
        row = {"index_code": "XAAA", "snapshot_date": day, "ticker": "NOVA3", "company": "NOVA", "Tipo": "ON",
               "theoretical_qty": day.day, "weight_pct": 1.0, "Data": f"{day:%d-%m-%Y}", "Setor": "S / T",
               "sector_weight_pct": 1.0, "sector_cum_weight_pct": 1.0, "source_file": f"raw/{day}",
               "loaded_at": dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)}
        pq.write_table(pa.Table.from_pylist([{c: row[c] for c in HISTORY_COLUMNS}]), tmp_path / f"{day}.parquet")

    land(dt.date(2025, 4, 15))
    assert [r.Data for r in snapshot_delta(read_history(spark, str(tmp_path))).collect()] == ["15-04-2025"]
    land(dt.date(2025, 6, 30))
    newest = snapshot_delta(read_history(spark, str(tmp_path))).collect()
    assert [(r.Data, r.diff_quantidade) for r in newest] == [("30-06-2025", 15)]


def test_newest_dates_reach_the_parquet_scan(spark, sf001):
    text = plan(snapshot_delta(read_history(spark, table_path(sf001, "holding_snapshots"))))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "In(Data" in line]
    assert pushed, "the newest dates should be pushed to the scan as an IN filter"


def test_small_join_fallback_gives_the_same_rows(spark, sf001):
    from pyspark.sql import functions as F

    from carteira.operators.joins import join_small
    history = read_history(spark, table_path(sf001, "holding_snapshots"))
    labels = history.groupBy("index_code", "Data").agg(F.count(F.lit(1)).alias("n"))
    fast = join_small(history, labels, ["index_code", "Data"], prune="Data")
    slow = join_small(history, labels, ["index_code", "Data"], byte_limit=0, prune="Data")
    # Only the checked side carries a broadcast hint; beyond the bound, the planner decides at run time.
    assert "broadcast" in fast._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in slow._jdf.queryExecution().analyzed().toString()
    assert fast.count() == slow.count() == history.where(F.col("Data").isNotNull()).count()
