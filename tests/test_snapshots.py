import pytest
from pyspark.sql import functions as F

from carteira.operators import snapshots as S
from carteira.schemas import REFINED_COLUMNS
from carteira.sources import read_history, table_path
from tests.history_rows import GOLDEN, GOLDEN_DELTA, history_df


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_golden_delta(spark):
    out = S.snapshot_delta(history_df(spark, GOLDEN))
    assert out.columns == REFINED_COLUMNS
    assert dict(out.dtypes)["diff_quantidade"] == "bigint"
    assert rows(out) == GOLDEN_DELTA


def test_only_latest_rows_give_zero_changes(spark):
    latest = [r for r in GOLDEN if r[0] == "10-03-2025"]
    out = S.snapshot_delta(history_df(spark, latest))
    assert rows(out) == {(i, e, s, d, q, None, 0) for i, e, s, d, q, _, _ in GOLDEN_DELTA}
    assert rows(S.first_snapshot_default(history_df(spark, GOLDEN))) == rows(out)


def test_empty_history_keeps_schema(spark):
    out = S.snapshot_delta(history_df(spark, []))
    assert out.columns == REFINED_COLUMNS and out.count() == 0


def test_dates_compare_as_dates(spark):
    h = history_df(spark, GOLDEN)
    (latest,) = S.previous_snapshot_date(h).collect()
    assert (str(latest["latest"]), str(latest["previous"])) == ("2025-03-10", "2025-03-07")


def test_order_and_partitioning_do_not_matter(spark):
    h = history_df(spark, GOLDEN)
    shuffled = h.repartition(7, F.rand(3)).orderBy(F.rand(5))
    assert rows(S.snapshot_delta(shuffled)) == GOLDEN_DELTA


def test_an_older_snapshot_changes_nothing(spark):
    older = GOLDEN + [("01-01-2025", "ALFA3", "ALFA", "Energia", 10**12), ("01-01-2025", "ZETA3", "ZETA", "Bancos", 5)]
    assert rows(S.snapshot_delta(history_df(spark, older))) == GOLDEN_DELTA


def test_totals_add_up_to_the_newest_snapshot(spark, sf001):
    h = read_history(spark, table_path(sf001, "holding_snapshots"))
    delta = S.snapshot_delta(h).groupBy("index_code").agg(F.sum("quantidade_total").alias("t"))
    direct = S.rows_on_latest(h).groupBy("index_code").agg(F.sum("theoretical_qty").alias("t"))
    assert rows(delta) == rows(direct)


def test_as_of_ignores_later_rows(spark):
    h = history_df(spark, GOLDEN)
    out = S.snapshot_delta(h, as_of="2025-03-07")
    assert {r["Data"] for r in out.collect()} == {"07-03-2025"}
    alfa = [r for r in out.collect() if r["empresa"] == "ALFA"][0]
    assert (alfa["quantidade_total"], alfa["quantidade_total_previous"], alfa["diff_quantidade"]) == (150, 1, 149)


def test_backfill_latest_equals_delta(spark):
    h = history_df(spark, GOLDEN)
    latest = S.delta_all_dates(h).where(F.col("Data") == "10-03-2025")
    assert rows(latest) == GOLDEN_DELTA
