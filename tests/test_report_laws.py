"""Reports without reference SQL, checked against brute-force pandas versions and laws."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from snapstar.plans import history_reports as hr
from snapstar.plans import measures, quality, reports
from snapstar.plans.warehouse import warehouse_from_exports
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DATASETS)
def wh(request, spark):
    return warehouse_from_exports(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def frames(wh):
    fact = wh.fact.toPandas()
    status = wh.dimension("status").toPandas().set_index("status_id")["status_name"]
    fact["resolution_key"] = fact["resolution_id"].map(status).str.lower().str.rstrip(" ")
    fact["vf"] = pd.to_datetime(fact["valid_from_id"].astype(str), format="%Y%m%d").dt.date
    fact["vt"] = pd.to_datetime(fact["valid_to_id"].astype("Int64").astype(str), format="%Y%m%d", errors="coerce").dt.date
    days = hr.snapshot_days(wh)
    return fact, status, days


def brute_valid(fact: pd.DataFrame, days) -> pd.DataFrame:
    """Rows valid on each day, by checking every row against every day."""
    out = []
    for d in days:
        open_or_later = fact["vt"].map(lambda v: v is None or pd.isna(v) or v >= d)
        part = fact[(fact["vf"] <= d) & open_or_later].copy()
        part["as_of_date"] = d
        out.append(part)
    return pd.concat(out, ignore_index=True)


def test_history_intervals_are_consistent(wh):
    rows = hr.history_interval_check(wh).collect()
    assert rows
    assert all(r.current_rows == 1 and r.gaps == 0 and r.overlaps == 0 for r in rows)


def test_bugs_as_of_matches_brute_force(wh, frames):
    fact, _, days = frames
    got = {(r.as_of_date, r.bug_id) for r in hr.bugs_as_of(wh).collect()}
    expected = brute_valid(fact, days)
    assert got == set(zip(expected["as_of_date"], expected["bug_id"]))
    assert len(got) == len(expected)


def test_weekly_trend_and_status_mix_match_brute_force(wh, frames):
    fact, status, days = frames
    valid = brute_valid(fact, days)
    resolved = {"fixed", "resolved", "won't fix", "unable to reproduce", "no change required"}
    trend = {r.snapshot_date: r for r in hr.weekly_kpi_trend(wh).collect()}
    for d, part in valid.groupby("as_of_date"):
        r = trend[d]
        assert r.bugs_current == len(part)
        assert r.bugs_open == int((~part["resolution_key"].isin(resolved)).sum())
        assert r.bugs_assigned == int((part["assignee_id"] != 0).sum())
        assert r.history_rows_to_date == int((fact["vf"] <= d).sum())
    last = trend[days[-1]]
    counts = measures.current_bug_counts(wh).collect()[0]
    assert (last.bugs_current, last.bugs_open, last.bugs_resolved, last.bugs_fixed) == (
        counts.bugs_current, counts.bugs_open, counts.bugs_resolved, counts.bugs_fixed)
    mix = pd.DataFrame([r.asDict() for r in hr.status_mix_by_snapshot(wh).collect()])
    assert mix.groupby("snapshot_date")["share"].sum().map(lambda s: math.isclose(s, 1.0)).all()
    valid["status_name"] = valid["status_id"].map(status)
    exp = valid.groupby(["as_of_date", "status_name"]).size()
    got = mix.set_index(["snapshot_date", "status_name"])["bugs"]
    assert dict(exp) == dict(got)


def test_assignee_backlog_matches_brute_force(wh, frames):
    fact, _, days = frames
    resolved = {"fixed", "resolved", "won't fix", "unable to reproduce", "no change required"}
    valid = brute_valid(fact[~fact["resolution_key"].isin(resolved)], days)
    exp = valid.groupby(["as_of_date", "assignee_id"]).size()
    got = {(r.snapshot_date, r.user_id): r.open_bugs for r in hr.assignee_backlog_as_of(wh).collect()}
    assert dict(exp) == got


def test_presence_gaps_match_brute_force(wh):
    kept = wh.kept.select("bug_id", "snapshot_date").distinct().toPandas()
    days = hr.snapshot_days(wh)
    got = {r.bug_id: r for r in hr.bug_presence_gaps(wh).collect()}
    for bug, part in kept.groupby("bug_id"):
        seen = sorted(part["snapshot_date"])
        between = [d for d in days if seen[0] < d < seen[-1] and d not in set(seen)]
        r = got[bug]
        assert (r.first_seen, r.last_seen, r.snapshots_seen, r.snapshots_missed) == (seen[0], seen[-1], len(seen), len(between))
        assert r.absent_from_latest == (seen[-1] < days[-1])


def test_approximate_reports_are_close(wh, frames):
    fact, _, _ = frames
    fact = fact.copy()
    fact["ym"] = fact["date_submitted_id"].map(lambda k: (k // 10000, k // 100 % 100) if k else (1900, 1))
    exact = fact.groupby("ym")["reporter_id"].nunique()
    for r in reports.approx_distinct_reporters_by_month(wh).collect():
        e = exact[(r.year, r.month)]
        assert abs(r.reporters_estimate - e) <= 0.05 * e
    exact_p = fact.groupby("project_id")["bug_id"].nunique()
    for r in reports.approx_distinct_bugs_by_project(wh).collect():
        assert abs(r.bugs_estimate - exact_p[r.project_id]) <= 0.05 * exact_p[r.project_id]


def test_percentiles_are_within_rank_tolerance(wh):
    rows = reports.resolution_days_percentiles(wh).collect()
    f = measures.labeled(wh, ["resolution", "category"]).where(measures.current() & measures.is_fixed())
    pdf = f.select("category_name", measures.days().alias("d")).toPandas().dropna()
    for r in rows:
        values = sorted(pdf[pdf["category_name"] == r.category_name]["d"].astype(int))
        n = len(values)
        assert r.n == n and r.max_days == values[-1]
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            rank = math.ceil(p * n)
            window = values[max(0, rank - 1 - tol): rank + tol]
            assert got in window


def test_rollups_and_cube_totals(wh):
    counts = measures.current_bug_counts(wh).collect()[0]
    cal = {r.level: r for r in reports.created_rollup_calendar(wh).collect() if r.level == 7}
    assert cal[7].bugs_created == counts.bugs_current and cal[7].bugs_open == counts.bugs_open
    os_rows = reports.bugs_rollup_os(wh).collect()
    grand = [r for r in os_rows if r.level == 7][0]
    assert grand.history_rows == counts.history_rows and grand.bugs_current == counts.bugs_current
    assert {r.level for r in os_rows} == {0, 1, 3, 7}
    cube = reports.bugs_cube_priority_severity(wh).collect()
    assert {r.level for r in cube} == set(range(8))
    for level in range(8):
        assert sum(r.bugs_current for r in cube if r.level == level) == counts.bugs_current


def test_spelling_variants_match_brute_force(wh):
    kept = wh.kept.toPandas()
    members = wh.name_members.toPandas()
    families = {"user": ["reporter", "assignee"], "version": ["product_version", "fixed_version"],
                "status": ["view_status", "status", "resolution"], "project": ["project"], "category": ["category"]}
    got = {(r.dimension, r.member_id, r.spelling): (r.occurrences, r.is_display) for r in quality.dimension_spelling_variants(wh).collect()}
    for fam, cols in families.items():
        vals = pd.concat([kept[c] for c in cols])
        vals = vals[vals.str.lower().str.rstrip(" ") != "unknown"]
        mk = vals.str.lower().str.rstrip(" ")
        m = members[members["dimension"] == fam].set_index("match_key")
        for key, group in vals.groupby(mk):
            spellings = group.value_counts()
            if len(spellings) < 2:
                continue
            mid = int(m.loc[key, "member_id"])
            for s, n in spellings.items():
                assert got[(fam, mid, s)] == (n, s == m.loc[key, "name"])


def test_release_fix_list_runs_start_at_last_break(wh, frames):
    fact, _, _ = frames
    got = {(r.version_id, r.bug_id): r.fixed_since for r in reports.release_fix_list(wh).collect()}
    fixed = {"fixed", "resolved"}
    expected = {}
    for bug, part in fact.sort_values("vf").groupby("bug_id"):
        cur = part.iloc[-1]
        if cur["fixed_version_id"] == 0 or cur["resolution_key"] not in fixed:
            continue
        since = cur["vf"]
        for _, row in part.iloc[::-1].iterrows():
            if row["fixed_version_id"] == cur["fixed_version_id"] and row["resolution_key"] in fixed:
                since = row["vf"]
            else:
                break
        expected[(cur["fixed_version_id"], bug)] = since
    assert got == expected


def test_unknown_shares_and_profile(wh):
    shares = quality.unknown_key_shares(wh).collect()
    assert len(shares) == 15 and all(0 <= r.current_share <= 1 for r in shares)
    prof = quality.snapshot_profile(wh).collect()
    staged = wh.staged.groupBy("snapshot_date").count().collect()
    assert {r.snapshot_date: r.rows for r in prof} == {r.snapshot_date: r["count"] for r in staged}


def test_dashboard_pages_hold_the_headline_values(wh):
    from snapstar.plans import dashboard

    rows = dashboard.dashboard_pages(wh).collect()
    assert {r.page for r in rows} == set(dashboard.PAGES)
    counts = measures.current_bug_counts(wh).collect()[0]
    card = {r.measure: r.value for r in rows if r.report == "open_today"}
    assert card["bugs_open"] == counts.bugs_open and card["bugs_current"] == counts.bugs_current
    by_month = sum(r.value for r in rows if r.report == "created_over_time" and r.measure == "bugs_created")
    assert by_month == counts.bugs_current
    card_2025 = {r.measure: r.value for r in dashboard.dashboard_pages(wh, year=2025).collect() if r.report == "open_today"}
    assert card_2025["bugs_current"] <= counts.bugs_current


def test_unnamed_measures_and_perspectives(wh):
    from snapstar.plans import dashboard

    row = dashboard.unnamed_model_measures(wh).collect()[0]
    fact = wh.fact.count()
    assert row.measure_1 is None and 0 <= row.resolution_rate <= 1 and row.bugs_ever > 0
    persp = dashboard.report_perspectives(wh).collect()
    sizes = {r.object_name: r.value for r in persp if r.object_kind == "table"}
    assert sizes["fact_bug"] == fact
    assert {r.perspective for r in persp} == set(dashboard.PERSPECTIVES)


def test_reopened_after_fix_matches_brute_force(wh, frames):
    fact, _, _ = frames
    flagged = {}
    for bug, part in fact.sort_values("vf").groupby("bug_id"):
        seen_fixed = False
        hit = False
        for res in part["resolution_key"]:
            if res == "reopened" and seen_fixed:
                hit = True
            if res in ("fixed", "resolved"):
                seen_fixed = True
        flagged[bug] = hit
    cur = fact[fact["is_current"]]
    exp = {}
    for v, part in cur.groupby("product_version_id"):
        exp[v] = (len(part), sum(flagged[b] for b in part["bug_id"]))
    got = {r.version_id: (r.bugs_current, r.bugs_reopened_after_fix) for r in reports.reopened_after_fix_by_version(wh).collect()}
    assert got == exp
