"""Distinct counts from stored sketches against exact ones."""

from __future__ import annotations

import pytest

from snapstar.functions.columns import key_to_date
from snapstar.plans.timelines import daily_activity, distinct_counts, time_to_resolution_curve
from snapstar.plans.warehouse import warehouse_from_exports
from tests.conftest import data_dir
from tests.exports import day


def test_sketches_of_days_answer_overlapping_periods(spark):
    wh = warehouse_from_exports(spark, data_dir("sf0.001"))
    periods = [(day("2008-01-01"), day("2025-12-31")), (day("2025-06-01"), day("2025-07-15")), (day("2025-07-01"), day("2025-07-01")), (day("2030-01-01"), day("2030-01-02"))]
    frame = spark.createDataFrame([*periods, periods[0]], "period_start date, period_end date")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in distinct_counts(daily_activity(wh), frame).collect()}
    rows = wh.fact.where("date_updated_id != 0").select(key_to_date("date_updated_id").alias("d"), "project_id", "bug_id", "reporter_id").toPandas()
    expected = {}
    for start, end in periods:
        part = rows[(rows.d >= start) & (rows.d <= end)]
        groups = [*part.groupby("project_id"), (None, part)] if len(part) else []
        expected |= {(start, end, key): (g.bug_id.nunique(), g.reporter_id.nunique()) for key, g in groups}
    assert found.keys() == expected.keys() and len(found) > 2
    for key, counts in expected.items():
        assert found[key] == pytest.approx(counts, rel=0.05)


def test_first_rows_are_sorted_only_within_their_bugs(spark):
    wh = warehouse_from_exports(spark, data_dir("sf0.001"))
    plan = time_to_resolution_curve(wh)._jdf.queryExecution().executedPlan().toString()
    # The plan ends with the rows that are read: they are dealt out by bug before any sorting.
    assert "hashpartitioning(bug_id" in plan[plan.rindex("SortAggregate") :]
