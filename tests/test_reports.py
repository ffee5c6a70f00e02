import math

import pytest
from pyspark.sql import functions as F

from carteira.operators import aggregates as G
from carteira.operators import analytics as A
from carteira.operators import cleaning as C
from carteira.operators import refined as R
from carteira.operators import refined_sql as RQ
from carteira.operators.snapshots import rows_on_latest, snapshot_delta
from carteira.sources import read_history, read_refined, table_path
from tests.compare import assert_same_rows, duckdb_rows
from tests.history_rows import GOLDEN, history_df


@pytest.mark.parametrize("tables", ["sf0.01", "odd"], indirect=True)
def test_daily_summary_sql(spark, tables):
    r = read_refined(spark, table_path(tables, "refined_totals"))
    assert_same_rows(R.daily_summary(spark, r), RQ.DAILY_SUMMARY, tables)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"], indirect=True)
def test_distinct_companies_within_five_percent(spark, tables):
    h = read_history(spark, table_path(tables, "holding_snapshots"))
    est = {r["index_code"]: r["companies_est"] for r in A.approx_distinct_companies(h).collect()}
    _, exact = duckdb_rows("SELECT index_code, COUNT(DISTINCT company) FROM holding_snapshots GROUP BY 1", tables)
    assert set(est) == {i for i, _ in exact}
    for index_code, n in exact:
        assert abs(est[index_code] - n) <= 0.05 * n, (index_code, est[index_code], n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"], indirect=True)
def test_quantiles_within_rank_error(spark, tables):
    h = read_history(spark, table_path(tables, "holding_snapshots"))
    values = {}
    for r in rows_on_latest(h).where(F.col("theoretical_qty").isNotNull()).select("Setor", "theoretical_qty").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["Setor"]: r for r in A.approx_quantity_quantiles(h).collect()}
    assert set(got) == set(values)
    for setor, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[setor]
        assert row["n"] == n
        slack = max(1, 0.01 * n)
        for p, q in ((0.5, row["q50"]), (0.9, row["q90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (setor, p, q)


def test_overlap_of_invented_indexes(spark):
    a = history_df(spark, [("10-03-2025", t, t, "S", 1) for t in ["A", "B", "C"]], "IDXA")
    b = history_df(spark, [("10-03-2025", t, t, "S", 1) for t in ["B", "C", "D", "E"]], "IDXB")
    c = history_df(spark, [("10-03-2025", t, t, "S", 1) for t in ["Z"]], "IDXC")
    got = {tuple(r) for r in A.index_overlap(a.unionByName(b).unionByName(c)).collect()}
    assert got == {("IDXA", "IDXB", 2, 5, 0.4)}


def test_golden_sector_reclassification(spark):
    got = [tuple(r) for r in A.sector_reclassifications(history_df(spark, GOLDEN)).collect()]
    assert got == [("IBOV", "MUDA", ["Varejo"], ["Energia"])]


def test_concentration_of_one_sector_is_one(spark):
    rows = [("10-03-2025", t, t, "Energia", 1) for t in ["A3", "B3"]]
    (row,) = A.sector_concentration(history_df(spark, rows)).collect()
    assert (row["sectors"], row["hhi"], row["hhi_previous"], row["change"]) == (1, 1.0, None, 0.0)


def test_global_sum_overflow_fails(spark):
    big = history_df(spark, [("10-03-2025", "A3", "A", "S", 2**62), ("10-03-2025", "B3", "B", "S", 2**62)])
    with pytest.raises(Exception):
        G.global_aggregate(big, G.HISTORY_TOTAL_AGGREGATES).collect()
    (row,) = G.global_aggregate(history_df(spark, []), G.HISTORY_TOTAL_AGGREGATES).collect()
    assert tuple(row) == (0, None, None, None)


def test_turnover_counts_tickers_that_moved_within_a_month(spark):
    from carteira.operators.analytics import constituent_turnover

    # Made-up holdings: B leaves and comes back in February, C enters in March.
    held = {"31-01-2025": "AB", "03-02-2025": "A", "04-02-2025": "AB", "03-03-2025": "ABC", "bad": "Z"}
    rows = [("X", day, ticker) for day, tickers in held.items() for ticker in tickers] + [("X", "31-01-2025", "A"), ("Y", "31-01-2025", "A")]
    history = spark.createDataFrame(rows, "index_code string, Data string, ticker string")
    found = constituent_turnover(history).orderBy("month").collect()
    assert [(r.index_code, str(r.month), r.tickers, r.entered, r.left, r.turnover) for r in found] == [
        ("X", "2025-02-01", 2, 1, 1, 0.5), ("X", "2025-03-01", 3, 1, 0, 1 / 3)]
