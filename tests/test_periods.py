"""Periods, identities and changes of the history against SQL and plain Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carteira.operators import identity, identity_sql, periods, periods_sql
from carteira.sources import read_history, table_path
from tests.compare import assert_same_rows
from tests.history_rows import history_df

CASES = [
    ("company_identity", identity.company_identity, identity_sql.COMPANY_IDENTITY),
    ("holding_periods", periods.holding_periods, periods_sql.HOLDING_PERIODS),
    ("weight_change_attribution", periods.weight_change_attribution, periods_sql.WEIGHT_CHANGE_ATTRIBUTION),
    ("security_master", periods.security_master, periods_sql.SECURITY_MASTER),
    ("sector_hierarchy_totals", periods.sector_hierarchy_totals, periods_sql.SECTOR_HIERARCHY_TOTALS),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"], indirect=True)
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_match_sql(spark, tables, name, build, sql):
    assert_same_rows(build(read_history(spark, table_path(tables, "holding_snapshots"))), sql, tables)


def test_periods_give_back_every_day(spark, sf001):
    history = read_history(spark, table_path(sf001, "holding_snapshots"))
    dates = periods.numbered_dates(history).select("index_code", "date")
    found = periods.holding_periods(history).join(dates, "index_code").where("date BETWEEN valid_from AND valid_to")
    found = found.select("date", *periods.ENTRY)
    expected = history.join(periods.numbered_dates(history), ["index_code", "Data"]).select("date", *periods.ENTRY).distinct()
    assert found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_weight_effects_add_up_to_the_change(spark, sf001):
    changes = periods.weight_change_attribution(read_history(spark, table_path(sf001, "holding_snapshots")))
    gap = F.abs(F.col("quantity_effect") + F.col("price_effect") - (F.col("weight") - F.col("weight_previous")))
    row = changes.agg(F.count("quantity_effect").alias("n"), F.max(gap).alias("gap")).first()
    assert row.n > 0 and row.gap <= 1.1e-6


def test_identity_follows_long_chains_and_crowded_tickers(spark):
    # Made-up names: a chain of 50 renamings, a ticker with very many spellings, and pairs linked at random.
    chance = random.Random(7)
    pairs = [(f"CHAIN {i}", f"C{i + d:03}") for i in range(50) for d in (0, 1)]
    pairs += [(f"SPELLING {i}", "MANY3") for i in range(2000)]
    pairs += [(f"R {chance.randrange(300)}", f"R{chance.randrange(300)}") for _ in range(300)] + [("Alone", "ONE3"), ("Alone", "ONE3")]
    owner = {}

    def find(x):
        while owner.setdefault(x, x) != x:
            x = owner[x]
        return x

    for company, ticker in pairs:
        owner[find(("c", company))] = find(("t", ticker))
    names, tickers = defaultdict(set), defaultdict(set)
    for company, ticker in pairs:
        names[find(("c", company))].add(company)
        tickers[find(("c", company))].add(ticker)
    expected = {(c, min(tickers[root]), len(names[root]), len(tickers[root])) for root in names for c in names[root]}
    rows = spark.createDataFrame([*pairs, (None, "C001"), ("Nothing", None)], "company string, ticker string")
    found = [tuple(r) for r in identity.company_identity(rows).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert identity.company_identity(history_df(spark, [])).count() == 0


def test_master_keeps_the_last_known_value(spark):
    # Made-up rows: a class without any value stays, a tie goes to the least text, and spelling does not matter.
    rows = [("03-03-2025", "A3", "alfa ", "S", 1), ("04-03-2025", "A3", None, "T", 1), ("05-03-2025", "A3", "ALFA", "T", 1)]
    other = [("05-03-2025", "A3", "BETA", "T", 1)]
    history = history_df(spark, rows).unionByName(history_df(spark, other, "OTHER"))
    found = periods.security_master(history).orderBy("valid_from").collect()
    assert [(r.company, r.Setor, str(r.valid_from), str(r.valid_to), r.is_current) for r in found] == [
        ("ALFA", "S", "2025-03-03", "2025-03-03", False), ("ALFA", "T", "2025-03-04", "2025-03-05", True)]


def test_hierarchy_counts_each_ticker_once_without_keeping_sets_of_them(spark):
    # Made-up rows: A stands in both subgroups of X and in Y, B twice in the same, C without any label.
    day = "10-03-2025"
    rows = history_df(spark, [(day, "A", "a", "X / 1", 1), (day, "A", "a", "X / 2", 2), (day, "A", "a", "Y", 4),
                              (day, "B", "b", "X / 1", 8), (day, "B", "b", "X / 1", 8), (day, "C", "c", None, 16)])
    totals = periods.sector_hierarchy_totals(rows)
    assert {(r.level, r.sector_group, r.subgroup): (r.tickers, r.quantity) for r in totals.collect()} == {
        ("index", None, None): (3, 39), ("group", "X", None): (2, 19), ("group", "Y", None): (1, 4), ("group", None, None): (1, 16),
        ("subgroup", "X", "1"): (2, 17), ("subgroup", "X", "2"): (1, 2), ("subgroup", "Y", None): (1, 4), ("subgroup", None, None): (1, 16)}
    assert "count(distinct" not in totals._jdf.queryExecution().optimizedPlan().toString()
