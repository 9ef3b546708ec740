"""Cleaning, validation, dimension keys and history on small hand-built exports.

Every row here is made up for the test: handles, summaries and dates are
invented and some are deliberately malformed.
"""

from __future__ import annotations

import dataclasses
import datetime

import pytest
from pyspark.sql import functions as F

from snapstar.config import CSV_HEADERS, TEXT_COLUMNS
from snapstar.functions.columns import parse_timestamp_ntz
from snapstar.functions.sequence import sequence_keys
from snapstar.operators.history import apply_snapshot, attach_keys, history_rows
from snapstar.plans import history_reports, measures, reports
from snapstar.plans.warehouse import build_warehouse
from snapstar.sources.landing import RAW_COLUMNS, read_export_csv

RAW_SCHEMA = ", ".join(
    ["bug_id bigint", "file_name string", "file_modified timestamp_ntz"]
    + [f"{c} string" for c in TEXT_COLUMNS]
    + ["date_submitted string", "date_updated string"]
)


def line(bug_id, file_name, **fields):
    base = {c: None for c in RAW_COLUMNS}
    base.update(bug_id=bug_id, file_name=file_name, file_modified=datetime.datetime(2025, 10, 6, 8, 0))
    base.update(
        project="Core", reporter="ann", priority="normal", severity="minor", reproducibility="always",
        category="General", view_status="public", status="new", resolution="open", summary="Made-up summary",
        date_submitted="2025-09-01", date_updated="2025-09-02",
    )
    base.update(fields)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, lines):
    return spark.createDataFrame(lines, RAW_SCHEMA)


def test_dates_parse_strictly(spark):
    values = ["2025-01-05", "2025-01-05 10:00", "2025-01-05 10:00:59", "0000-00-00 00:00", "31/12/2024 10:00",
              "2025-02-30", "2025-01-05 24:00", " 2025-01-05", "not-a-date", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string").select("s", parse_timestamp_ntz("s").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got["2025-01-05"] == datetime.datetime(2025, 1, 5)
    assert got["2025-01-05 10:00"] == datetime.datetime(2025, 1, 5, 10, 0)
    assert got["2025-01-05 10:00:59"] == datetime.datetime(2025, 1, 5, 10, 0, 59)
    for bad in ["0000-00-00 00:00", "31/12/2024 10:00", "2025-02-30", "2025-01-05 24:00", " 2025-01-05", "not-a-date", ""]:
        assert got[bad] is None, bad
    assert dict(df.dtypes)["t"] == "timestamp_ntz"


def test_tokens_fill_and_lower_case(spark):
    f = "tracker-dump-2025-10-06-s0.csv"
    rows = [
        line(1, f, priority="NA", severity="#N/A", assignee="", reporter="none", category="User Interface ", os_name="nan"),
        line(2, f, priority="none", resolution="FIXED"),
    ]
    wh = build_warehouse(raw_frame(spark, rows))
    got = {r.bug_id: r for r in wh.staged.collect()}
    assert got[1].priority == "unknown" and got[1].severity == "unknown"
    assert got[1].assignee == "Unknown" and got[1].reporter == "none" and got[1].os_name == "Unknown"
    assert got[1].category == "user interface "
    assert got[2].priority == "none" and got[2].resolution == "fixed"
    assert got[1].snapshot_date == datetime.date(2025, 10, 6)


def test_exact_repeats_and_resends_collapse(spark):
    a = "tracker-dump-2025-10-06-s0.csv"
    b = "tracker-dump-2025-10-06-s0-resend.csv"
    rows = [line(1, a), line(1, a), line(1, b, priority="NORMAL"), line(2, a)]
    wh = build_warehouse(raw_frame(spark, rows))
    assert wh.staged.count() == 2
    assert wh.report.count() == 0


def test_conflicting_and_overlong_groups_are_quarantined(spark):
    f = "tracker-dump-2025-10-06-s0.csv"
    rows = [line(1, f, summary="one"), line(1, f, summary="two"), line(2, f, summary="x" * 501, reporter="r" * 101), line(3, f)]
    wh = build_warehouse(raw_frame(spark, rows))
    rep = {(r.bug_id, r.rule): r for r in wh.report.collect()}
    assert rep[(1, "duplicate_key")].n_rows == 2 and rep[(1, "duplicate_key")].bad_columns == ""
    assert rep[(2, "too_long")].bad_columns == "reporter,summary"
    assert sorted(r.bug_id for r in wh.fact.collect()) == [3]


def test_members_merge_case_and_trailing_spaces(spark):
    rows = [
        line(1, "tracker-dump-2025-10-06-s0.csv", reporter="ann", assignee="dev1"),
        line(2, "tracker-dump-2025-10-13-s0.csv", reporter="ANN", assignee="dev2"),
        line(3, "tracker-dump-2025-10-13-s0.csv", reporter="ann ", assignee="Dev1"),
        line(4, "tracker-dump-2025-10-06-s0.csv", reporter="Bob", assignee="unknown"),
    ]
    wh = build_warehouse(raw_frame(spark, rows))
    users = {r.user_id: r.user_name for r in wh.dimension("user").collect()}
    # First day 10-06: ann, bob, dev1 (by match key); 10-13: dev2.
    assert users == {0: "Unknown", 1: "ann", 2: "Bob", 3: "dev1", 4: "dev2"}
    fact = {r.bug_id: r for r in wh.fact.collect()}
    assert fact[2].reporter_id == fact[3].reporter_id == 1
    assert fact[4].assignee_id == 0


def test_os_triples(spark):
    f = "tracker-dump-2025-10-06-s0.csv"
    rows = [
        line(1, f, os_platform="PC", os_name="Windows", os_version="11"),
        line(2, f, os_platform="pc", os_name="windows", os_version="11 "),
        line(3, f, os_platform="Mac"),
        line(4, f),
    ]
    wh = build_warehouse(raw_frame(spark, rows))
    oses = {r.os_id: (r.os_platform, r.os_name, r.os_version) for r in wh.dim_os().collect()}
    assert oses == {0: ("Unknown",) * 3, 1: ("Mac", "Unknown", "Unknown"), 2: ("PC", "Windows", "11")}
    fact = {r.bug_id: r.os_id for r in wh.fact.collect()}
    assert fact == {1: 2, 2: 2, 3: 1, 4: 0}


def test_history_intervals_follow_each_bugs_next_export(spark):
    d1, d2, d3 = ("tracker-dump-2025-10-06-s0.csv", "tracker-dump-2025-10-13-s0.csv", "tracker-dump-2025-10-20-s0.csv")
    rows = [line(1, d1), line(1, d2), line(3, d1), line(3, d3), line(4, d1)]
    wh = build_warehouse(raw_frame(spark, rows))
    hist = {(r.bug_id, r.valid_from_id): (r.valid_to_id, r.is_current) for r in wh.fact.collect()}
    assert hist == {
        (1, 20251006): (20251012, False),
        (1, 20251013): (None, True),
        (3, 20251006): (20251019, False),
        (3, 20251020): (None, True),
        (4, 20251006): (None, True),
    }
    keys = {r.bug_fact_key for r in wh.fact.collect()}
    assert 20251006 * 10**10 + 1 in keys


def test_top_developer_without_candidates(spark):
    rows = [line(1, "tracker-dump-2025-10-06-s0.csv")]
    wh = build_warehouse(raw_frame(spark, rows))
    row = measures.top_developer(wh).collect()[0]
    assert row.summary == "Aucune donnée" and row.user_name is None and row.bugs is None


def test_top_developer_tie_breaks(spark):
    f = "tracker-dump-2025-10-06-s0.csv"
    rows = [
        line(1, f, assignee="amy", resolution="fixed", date_submitted="2025-09-01", date_updated="2025-09-11"),
        line(2, f, assignee="zed", resolution="fixed", date_submitted="2025-09-01", date_updated="2025-09-11"),
        line(3, f, assignee="bob", resolution="fixed", date_submitted="2025-09-01", date_updated="2025-09-01"),
    ]
    wh = build_warehouse(raw_frame(spark, rows))
    # All have one resolved bug; bob's mean is lowest (0 days counts as 1).
    assert measures.top_developer(wh).collect()[0].summary == "bob : 1 bugs (1.0 d/bug)"


def test_os_family_rules(spark):
    f = "tracker-dump-2025-10-06-s0.csv"
    names = ["Windows", "Mac OS X", "Ubuntu", "FreeBSD", None, "Red Hat"]
    rows = [line(i, f, os_name=n, os_platform="PC") for i, n in enumerate(names)]
    wh = build_warehouse(raw_frame(spark, rows))
    got = {r.family: r.bugs for r in reports.bugs_by_os_family(wh).collect()}
    assert got == {"windows": 1, "macos": 1, "linux": 2, "other": 1, "unknown": 1}


def test_sequence_keys_count_within_each_group(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 500).alias("k"))
    rows = sorted((r.g, r.k, r.key) for r in sequence_keys(df, "key", ["k"], group_col="g").collect())
    for g in "012":
        keys = [key for group, _, key in rows if group == g]
        assert keys == list(range(1, len(keys) + 1))


def test_weeks_follow_iso_years(spark):
    name = "tracker-dump-2025-10-06-s0.csv"
    days = ["2024-12-29", "2024-12-30", "2025-01-05", "2025-01-06", "2025-01-05\n"]
    wh = build_warehouse(raw_frame(spark, [line(i, name, date_submitted=d) for i, d in enumerate(days)]))
    got = [(r.iso_year, r.iso_week, r.bugs_created, r.bugs_created_to_date) for r in reports.created_by_week(wh).orderBy("week_start").collect()]
    # The day with a line break is no date, so its bug counts for the first week of 1900.
    assert got == [(1900, 1, 1, 1), (2024, 52, 1, 2), (2025, 1, 2, 4), (2025, 2, 1, 5)]


def test_rows_without_a_day_stay_out_and_doubled_history_overlaps(spark):
    name = "tracker-dump-2025-10-06-s0.csv"
    wh = build_warehouse(raw_frame(spark, [line(1, name), line(2, "tracker-dump.csv"), line(2, "tracker-dump.csv", status="closed")]))
    assert [r.bug_id for r in wh.fact.collect()] == [1]
    doubled = dataclasses.replace(wh, fact=wh.fact.union(wh.fact))
    assert [r.overlaps for r in history_reports.history_interval_check(doubled).collect()] == [1]


def test_folding_snapshots_equals_backfill(spark):
    days = ["2025-10-06", "2025-10-13", "2025-10-20"]
    rows = [line(1, f"tracker-dump-{days[0]}-s0.csv"), line(1, f"tracker-dump-{days[1]}-s0.csv", status="resolved"),
            line(2, f"tracker-dump-{days[0]}-s0.csv"), line(2, f"tracker-dump-{days[2]}-s0.csv"),
            line(3, f"tracker-dump-{days[1]}-s0.csv"), line(1, f"tracker-dump-{days[2]}-s0.csv", resolution="fixed")]
    wh = build_warehouse(raw_frame(spark, rows))
    keyed = attach_keys(wh.kept, wh.name_members, wh.os_members)
    by_day = [keyed.where(F.col("snapshot_date") == F.lit(d).cast("date")) for d in days]
    folded = history_rows(by_day[0])
    for day_rows in by_day[1:]:
        folded = apply_snapshot(folded, day_rows)
    assert sorted(folded.collect()) == sorted(wh.fact.collect())
    with pytest.raises(ValueError):
        apply_snapshot(folded, by_day[0])


def test_a_file_with_only_a_header_is_checked_too(spark, tmp_path):
    names = list(CSV_HEADERS)
    whole, short = tmp_path / "whole.csv", tmp_path / "short.csv"
    whole.write_text(",".join(names) + "\n")
    short.write_text(",".join(n for n in names if n != "Summary") + "\n")
    assert read_export_csv(spark, str(whole)).collect() == []
    with pytest.raises(Exception, match="lacks Summary"):
        read_export_csv(spark, str(short)).collect()
