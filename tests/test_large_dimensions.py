"""Key and name lookups give the same rows whatever the size of a dimension."""

from __future__ import annotations

import pytest

from snapstar.config import FACT_ROLES
from snapstar.operators.dimensions import name_member_candidates, os_member_candidates
from snapstar.operators.history import attach_keys
from snapstar.plans.measures import labeled
from snapstar.plans.warehouse import build_warehouse
from tests.exports import line, raw_lines


@pytest.fixture(scope="module")
def wh(spark):
    days = ("2025-06-02", "2025-06-09")
    people = [("ann", "bob"), ("Ann ", None), ("unknown", "ann"), (None, None), ("cy", "cy")]
    return build_warehouse(raw_lines(spark, [line(i, d, reporter=a, assignee=b, status=f"s{i % 2}", os_name="linux") for d in days for i, (a, b) in enumerate(people)]))


def test_keys_of_large_dimensions_equal_those_of_small_ones(wh):
    small, large = (attach_keys(wh.kept, wh.name_members, wh.os_members, small=n) for n in (1000, 0))
    large = large.select(*small.columns)
    assert small.count() == large.count() == 10
    assert small.exceptAll(large).count() == 0 and small.where("assignee_id = 0").count() == 4


def test_names_of_large_dimensions_equal_those_of_small_ones(wh):
    small, large = (labeled(wh, list(FACT_ROLES), small=n) for n in (1000, -1))
    large = large.select(*small.columns)
    assert small.count() == large.count() == 10
    assert small.exceptAll(large).count() == 0 and small.where("assignee_name = 'Unknown'").count() == 4


def test_lookups_of_small_dimensions_move_no_history_rows(spark, wh):
    # The stored members of all dimensions together may be too large to be broadcast by their size.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = labeled(wh, ["status", "project"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("candidates", [name_member_candidates, os_member_candidates])
def test_members_are_found_without_sorting_all_rows(wh, candidates):
    plan = candidates(wh.kept)._jdf.queryExecution().executedPlan().toString()
    # The plan ends with the rows that are read, so its last step is the first one.
    assert plan.rindex("HashAggregate") > plan.rindex("SortAggregate")
