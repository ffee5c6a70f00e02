"""Jobs over the stored snapshot history (``holding_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.operators import aggregates, analytics, cleaning, identity, periods, quality, snapshots
from carteira.sources.tables import read_history, table_path

# Cut-off of the past refine run reproduced by :func:`snapshot_delta_as_of`.
AS_OF = "2025-03-10"


def history(spark: SparkSession, tables: str) -> DataFrame:
    return read_history(spark, table_path(tables, "holding_snapshots"))


def grouped_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Sums of quantity and weight and row counts per index, date text and sector."""
    return aggregates.grouped_aggregate(history(spark, tables), aggregates.HISTORY_GROUP_KEYS,
                                        aggregates.HISTORY_GROUP_AGGREGATES)


def global_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, summed and greatest quantity and summed weight of the whole history."""
    return aggregates.global_aggregate(history(spark, tables), aggregates.HISTORY_TOTAL_AGGREGATES)


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.conform_schema(history(spark, tables))


def select_columns(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.select_columns(history(spark, tables))


def rename_columns(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.rename_columns(history(spark, tables))


def format_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    """Per snapshot day: its dd-MM-yyyy text and the rows whose Data differs."""
    return quality.snapshot_date_labels(history(spark, tables))


def parse_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    """Per distinct Data text: the parsed date (null when invalid) and its rows."""
    return quality.date_text_report(history(spark, tables))


def latest_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    return snapshots.latest_snapshot_date(history(spark, tables))


def previous_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    return snapshots.previous_snapshot_date(history(spark, tables))


def filter_on_date(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of each index's newest snapshot."""
    return snapshots.rows_on_latest(history(spark, tables))


def drop_helper_column(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of each index's previous snapshot, without the parsed date used to pick it."""
    return snapshots.rows_on_previous_date(history(spark, tables))


def filter_before_date(spark: SparkSession, tables: str) -> DataFrame:
    """Per index and older date: rows and summed quantity, the previous-date pool."""
    return snapshots.rows_before_latest(history(spark, tables))


def current_totals(spark: SparkSession, tables: str) -> DataFrame:
    return snapshots.current_totals(history(spark, tables))


def previous_totals(spark: SparkSession, tables: str) -> DataFrame:
    return snapshots.previous_totals(history(spark, tables))


def join_previous_totals(spark: SparkSession, tables: str) -> DataFrame:
    h = history(spark, tables)
    return snapshots.join_previous_totals(snapshots.current_totals(h), snapshots.previous_totals(h))


def snapshot_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Newest totals per index, company and sector with their change."""
    return snapshots.snapshot_delta(history(spark, tables))


def snapshot_delta_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """The refine as a run on :data:`AS_OF` would have produced it."""
    return snapshots.snapshot_delta(history(spark, tables), as_of=AS_OF)


def first_snapshot_default(spark: SparkSession, tables: str) -> DataFrame:
    return snapshots.first_snapshot_default(history(spark, tables))


def sector_delta(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sector_delta(history(spark, tables))


def constituent_changes(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.constituent_changes(history(spark, tables))


def constituent_turnover(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.constituent_turnover(history(spark, tables))


def sector_reclassifications(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sector_reclassifications(history(spark, tables))


def company_presence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.company_presence_gaps(history(spark, tables))


def company_quantity_history(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.company_quantity_history(history(spark, tables))


def index_size_over_time(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.index_size_over_time(history(spark, tables))


def sector_share_of_index(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sector_share_of_index(history(spark, tables))


def index_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.index_overlap(history(spark, tables))


def company_cross_index_exposure(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.company_cross_index_exposure(history(spark, tables))


def approx_distinct_companies(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_distinct_companies(history(spark, tables))


def approx_quantity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_quantity_quantiles(history(spark, tables))


def weight_view_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.weight_view_mismatch(history(spark, tables))


def weight_drift(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.weight_drift(history(spark, tables))


def sector_concentration(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sector_concentration(history(spark, tables))


def share_class_changes(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.share_class_changes(history(spark, tables))


def bad_date_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.bad_date_rows(history(spark, tables))


def date_label_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return quality.date_label_mismatch(history(spark, tables))


def duplicate_snapshot_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_snapshot_rows(history(spark, tables))


def weight_sum_check(spark: SparkSession, tables: str) -> DataFrame:
    return quality.weight_sum_check(history(spark, tables))


def repeated_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return quality.repeated_snapshots(history(spark, tables))


def late_snapshot_files(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_snapshot_files(history(spark, tables))


def sector_accumulated_weight_check(spark: SparkSession, tables: str) -> DataFrame:
    return quality.sector_accumulated_weight_check(history(spark, tables))


def quality_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    """The refine output's ruleset evaluated on the newest-snapshot refine."""
    return quality.evaluate_rules(snapshots.snapshot_delta(history(spark, tables)))


def company_identity(spark: SparkSession, tables: str) -> DataFrame:
    return identity.company_identity(history(spark, tables))


def holding_periods(spark: SparkSession, tables: str) -> DataFrame:
    return periods.holding_periods(history(spark, tables))


def weight_change_attribution(spark: SparkSession, tables: str) -> DataFrame:
    return periods.weight_change_attribution(history(spark, tables))


def security_master(spark: SparkSession, tables: str) -> DataFrame:
    return periods.security_master(history(spark, tables))


def sector_hierarchy_totals(spark: SparkSession, tables: str) -> DataFrame:
    return periods.sector_hierarchy_totals(history(spark, tables))
