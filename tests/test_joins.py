"""How rows are dealt to tasks."""

import pytest

from carteira.operators import analytics, joins, periods
from tests.history_rows import GOLDEN, history_df


@pytest.mark.parametrize("report", [
     periods.holding_periods, periods.weight_change_attribution,
    periods.sector_hierarchy_totals, analytics.constituent_turnover])
def test_the_number_of_tasks_follows_the_rows(spark, monkeypatch, report):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    plan = report(history_df(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert f", {len(GOLDEN) // 2 + 1}), REPARTITION_BY_NUM" in plan
