"""Changes, resolutions, workflow steps, role measures, file intake and star tables on small exports."""

from __future__ import annotations

import pytest

from snapstar.plans import bug_changes, quality, role_measures
from snapstar.plans.intake import export_file_intake
from snapstar.plans.role_measures import RoleFilter, in_year, none_of, one_of
from snapstar.plans.warehouse import build_warehouse
from snapstar.sources import star_tables
from tests.exports import day, line, raw_lines

W1, W2, W3, W4 = "2025-06-02", "2025-06-09", "2025-06-16", "2025-06-23"
SENT = {"date_submitted": "2025-06-01 10:00", "date_updated": "2025-06-11"}
LINES = [
    # Resolved in the second export; the third doesn't say how, the fourth under another name.
    line(1, W1, status="new", resolution="open", priority="Normal", reproducibility="always", summary="A", **SENT),
    line(1, W2, status="assigned", resolution="fixed", priority="normal ", assignee="ann", summary="A", **SENT),
    line(1, W3, status="assigned", resolution="N/A", priority="NORMAL", assignee="Ann", summary="A", **SENT),
    line(1, W4, status="resolved", resolution="resolved", priority="normal", assignee="ann", summary="A!", **SENT),
    # Resolved before its first export, and missing from two.
    line(2, W1, status="closed", resolution="fixed", reproducibility="always", os_name="Linux", date_submitted="2024-01-05"),
    line(2, W4, status="closed", resolution="fixed", reproducibility="always", os_name="Linux", date_submitted="2024-01-05"),
    # Reopened once, with no status in between.
    line(3, W1, status="feedback", resolution="fixed", reproducibility="random"),
    line(3, W2, resolution="reopened", reproducibility="random"),
    line(3, W3, status="feedback", resolution="won't fix", reproducibility="random"),
    line(4, W4, status="new", resolution="duplicate", **SENT),
]


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(raw_lines(spark, LINES))


@pytest.fixture(scope="module")
def empty(spark):
    return build_warehouse(raw_lines(spark, []))


def test_changes_between_exports(wh, empty):
    found = {tuple(r) for r in bug_changes.bug_change_log(wh).collect()}
    assert found == {
        (1, day(W2), "status", day(W1), "new", "assigned"),
        (1, day(W2), "resolution", day(W1), "open", "fixed"),
        (1, day(W2), "reproducibility", day(W1), "always", "Unknown"),
        (1, day(W2), "assignee", day(W1), "Unknown", "ann"),
        (1, day(W3), "resolution", day(W2), "fixed", "Unknown"),
        (1, day(W4), "resolution", day(W3), "Unknown", "resolved"),
        (1, day(W4), "status", day(W3), "assigned", "resolved"),
        (1, day(W4), "summary", day(W3), "A", "A!"),
        (3, day(W2), "status", day(W1), "feedback", "Unknown"),
        (3, day(W2), "resolution", day(W1), "fixed", "reopened"),
        (3, day(W3), "status", day(W2), "Unknown", "feedback"),
        (3, day(W3), "resolution", day(W2), "reopened", "won't fix"),
    }
    assert bug_changes.bug_change_log(empty).count() == 0


def test_resolution_dates(wh, empty):
    found = {tuple(r) for r in bug_changes.bug_resolution_dates(wh).collect()}
    assert found == {
        (1, "resolved", day(W1), day(W2), 0, 8),
        (2, "fixed", None, day(W1), 0, None),
        (3, "won't fix", day(W2), day(W3), 1, None),  # submitted on an unknown day
    }
    assert bug_changes.bug_resolution_dates(empty).count() == 0


def test_workflow_stays(wh, empty):
    found = {tuple(r) for r in bug_changes.workflow_step_times(wh).collect()}
    assert found == {
        ("new", "assigned", 1, 1, 7.0, 7),
        ("assigned", "resolved", 1, 1, 14.0, 14),
        ("resolved", None, 1, 1, 0.0, 0),
        ("closed", None, 1, 1, 21.0, 21),
        ("feedback", None, 1, 1, 21.0, 21),
        ("new", None, 1, 1, 0.0, 0),
    }
    assert bug_changes.workflow_step_times(empty).count() == 0


def by(rows, role):
    return {r[role]: r for r in rows.collect()}


def test_measures_keep_their_own_condition(wh):
    # Resolution counts ignore the filter on resolutions, the others obey it.
    rows = by(role_measures.measures_by_roles(wh, ["status"], [one_of("resolution", "Fixed ")]), "status")
    assert set(rows) == {"closed"}
    assert (rows["closed"].bugs_current, rows["closed"].history_rows, rows["closed"].bugs_resolved, rows["closed"].bugs_open) == (1, 2, 1, 0)
    # Grouped by resolution, they repeat the total of each other group.
    rows = by(role_measures.measures_by_roles(wh, ["resolution"], []), "resolution")
    assert {k: (r.bugs_current, r.bugs_open, r.bugs_resolved, r.bugs_fixed) for k, r in rows.items()} == dict.fromkeys(("resolved", "fixed", "won't fix", "duplicate"), (1, 1, 3, 2))
    # So does the number of bugs that always reproduce, over the whole history.
    rows = by(role_measures.measures_by_roles(wh, ["reproducibility"], []), "reproducibility")
    assert {k: (r.bugs_current, r.always_reproducible) for k, r in rows.items()} == {"Unknown": (2, 2), "always": (1, 2), "random": (1, 2)}
    assert rows["always"].always_ratio == 2.0


def test_measures_take_any_role(wh, empty):
    total = role_measures.measures_by_roles(wh, [], [in_year("date_submitted", 1900)]).collect()
    assert [(r.bugs_current, r.history_rows, r.avg_resolution_days) for r in total] == [(1, 3, None)]
    rows = by(role_measures.measures_by_roles(wh, ["os", "valid_from"], [none_of("status", "new"), RoleFilter("valid_from", lambda d: d > day(W2))]), "os")
    assert {k: (r.valid_from, r.bugs_current) for k, r in rows.items() if "Linux" in k} == {"Unknown / Linux / Unknown": (day(W4), 1)}
    assert by(role_measures.measures_by_roles(wh, ["assignee"], []), "assignee")["ann"].avg_resolution_days == 10.0
    with pytest.raises(ValueError, match="no role"):
        role_measures.measures_by_roles(wh, ["colour"], [])
    assert role_measures.measures_by_roles(empty).count() == 0


def test_intake_of_repeated_late_and_undated_files(spark):
    lines = [
        line(1, W1, summary="A"),
        line(1, W1, summary="A"),
        line(2, W1, summary="NA"),
        line(1, f"dump-{W1}-resend.csv", W3, summary="A"),
        line(2, f"dump-{W1}-resend.csv", W3, summary="N/A"),  # the same once cleaned
        line(3, f"dump-{W1}-late.csv", W3, summary="B"),
        line(2, f"dump-{W1}-late.csv", W3, summary="contradicts"),
        line(1, W2, summary="A"),
        line(1, "dump-latest.csv", W4, summary="A"),
        line(1, "dump-2025-13-45.csv", W4, summary="x" * 501),
    ]
    raw = raw_lines(spark, lines)
    rows = {r.file_name: tuple(r)[1:3] + tuple(r)[4:] for r in export_file_intake(raw).collect()}
    assert rows == {
        f"tracker-dump-{W1}-a.csv": (day(W1), True, 3, 2, 2, 1, False),
        f"dump-{W1}-resend.csv": (day(W1), True, 2, 2, 0, 1, True),
        f"dump-{W1}-late.csv": (day(W1), True, 2, 2, 2, 1, True),
        f"tracker-dump-{W2}-a.csv": (day(W2), True, 1, 1, 1, 0, False),
        "dump-latest.csv": (day(W4), False, 1, 1, 1, 1, False),
        "dump-2025-13-45.csv": (day(W4), False, 1, 1, 1, 1, False),
    }
    given = {r.file_name: r for r in export_file_intake(raw, fallback_day=day(W1)).collect()}
    assert (given["dump-latest.csv"].snapshot_date, given["dump-latest.csv"].rows_new, given["dump-latest.csv"].is_late) == (day(W1), 0, True)
    assert export_file_intake(raw.where("false")).count() == 0


def test_star_tables_refuse_incomplete_rows(spark, wh, empty, tmp_path):
    root = str(tmp_path / "star")
    rows = star_tables.warehouse_required_values(wh, root).collect()
    assert len(rows) == 29 and all(r.missing == 0 for r in rows)
    sizes = {r.table_name: (r.rows_before, r.rows_after) for r in rows}
    assert sizes["fact_bug"] == (0, len(LINES)) and sizes["os"] == (1, 2) and sizes["user"] == (1, 2) and sizes["project"] == (1, 1)

    # A row without an id stays out, with the reason.
    broken = spark.createDataFrame([(None, "nobody"), (7, None), (8, "")], "user_id bigint, user_name string")
    star_tables.write_rows(broken, root, "user")
    assert {r.user_id for r in star_tables.read_rows(spark, root, "user").collect()} == {0, 1, 8}
    assert {(r.user_name, r.missing) for r in star_tables.refused_rows(spark, root, "user").collect()} == {("nobody", "user_id"), (None, "user_name")}

    star_tables.load_star(wh, root)  # again: nothing is doubled
    assert star_tables.read_rows(spark, root, "fact_bug").count() == len(LINES)
    assert star_tables.read_rows(spark, root, "status").count() == wh.dimension("status").count()
    unused = str(tmp_path / "empty")
    assert {r.rows_after for r in star_tables.warehouse_required_values(empty, unused).collect()} == {0, 1}


def test_profile_of_an_export_without_a_day(spark):
    raw = raw_lines(spark, [line(1, "dump-latest.csv", W1, priority="High"), line(2, "dump-latest.csv", W1, priority="high")])
    row = quality.snapshot_profile(build_warehouse(raw)).first()
    assert (row.snapshot_date, row.rows, row.top_priority, row.top_priority_share) == (None, 2, "high", 1.0)


def test_orphaned_fact_keys_are_found(wh):
    dims = quality.warehouse_dimensions(wh)
    assert quality.fact_foreign_key_check(wh.fact, dims).count() == 0
    dims["status"] = dims["status"].where("status_name != 'closed'")
    closed = wh.dimension("status").where("status_name = 'closed'").first().status_id
    assert [tuple(r) for r in quality.fact_foreign_key_check(wh.fact, dims).collect()] == [("status", closed, 2)]
