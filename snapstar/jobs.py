"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``bug_dump_rows.parquet`` (raw export lines) and, for the
file-catalogue jobs, ``dump_listing.parquet`` and ``held_files.parquet``.
Every job reads the raw lines, builds the warehouse with Spark and returns
its result as a DataFrame without collecting it.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.functions.columns import day_from_text
from snapstar.plans import bug_changes, duplicates, intake, role_measures
from snapstar.plans import dashboard as dash
from snapstar.plans import history_reports as hr
from snapstar.plans import measures as m
from snapstar.plans import quality as q
from snapstar.plans import reports as r
from snapstar.plans import timelines
from snapstar.plans.loads import load_as_landed, reload_day, weekly_load
from snapstar.plans.loads import load_run_log as run_log
from snapstar.plans.warehouse import SHARED_WAREHOUSES, Warehouse
from snapstar.session import scratch_folder
from snapstar.sources import star_tables
from snapstar.sources.landing import discover_new_exports, read_dump_rows, table_path
from snapstar.sources.warehouse_io import read_warehouse, write_warehouse


def shared_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of ``tables_dir``, built once per session and unchanged input."""
    return SHARED_WAREHOUSES.get(spark, tables_dir)


_wh = shared_warehouse


# Staging and validation.
def staged_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned, de-duplicated snapshot rows of every export line."""
    return _wh(spark, tables_dir).staged


def export_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(bug, snapshot day) groups breaking the key or length rules: the quarantine."""
    return _wh(spark, tables_dir).report


def new_export_discovery(spark: SparkSession, tables_dir: str, token: str = "tracker-dump") -> DataFrame:
    """Listed export files matching the dump pattern and not held locally yet."""
    listing = spark.read.parquet(table_path(tables_dir, "dump_listing"))
    held = spark.read.parquet(table_path(tables_dir, "held_files"))
    return discover_new_exports(listing, held, token)


def export_file_intake(spark: SparkSession, tables_dir: str, fallback_day: datetime.date | None = None) -> DataFrame:
    """Per export file: its snapshot day, what it adds, and whether it came late or again."""
    return intake.export_file_intake(read_dump_rows(spark, tables_dir), fallback_day)


# Dimensions.
def dim_single_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project, priority, severity, reproducibility and category dimensions."""
    return q.dim_single_source(_wh(spark, tables_dir))


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension fed by reporters and assignees."""
    return q.dim_user(_wh(spark, tables_dir))


def dim_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version dimension fed by product and fixed-in versions."""
    return q.dim_version(_wh(spark, tables_dir))


def dim_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status dimension shared by view status, workflow status and resolution."""
    return q.dim_status(_wh(spark, tables_dir))


def dim_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-system dimension keyed on (platform, name, version)."""
    return q.dim_os(_wh(spark, tables_dir))


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse calendar of observed days."""
    return q.dim_calendar(_wh(spark, tables_dir))


def dimension_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that the dimensions merge, and the displayed one."""
    return q.dimension_spelling_variants(_wh(spark, tables_dir))


# History.
def bug_history_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type 2 history fact, built in memory (not written)."""
    return _wh(spark, tables_dir).fact


def history_interval_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.history_interval_check(_wh(spark, tables_dir))


def bug_presence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.bug_presence_gaps(_wh(spark, tables_dir))


def snapshot_delta_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.snapshot_delta_counts(_wh(spark, tables_dir))


def bug_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute change of every bug between its exports."""
    return bug_changes.bug_change_log(_wh(spark, tables_dir))


def bug_resolution_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each resolved bug was resolved, read from its history."""
    return bug_changes.bug_resolution_dates(_wh(spark, tables_dir))


def workflow_step_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time that bugs spend in each workflow status, by the status that follows."""
    return bug_changes.workflow_step_times(_wh(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.load_audit(_wh(spark, tables_dir))


def bugs_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.bugs_as_of(_wh(spark, tables_dir))


def status_mix_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.status_mix_by_snapshot(_wh(spark, tables_dir))


def weekly_kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.weekly_kpi_trend(_wh(spark, tables_dir))


def assignee_backlog_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.assignee_backlog_as_of(_wh(spark, tables_dir))


def history_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.history_star_view(_wh(spark, tables_dir))


def current_bug_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.current_bug_state(_wh(spark, tables_dir))


# Quality.
def unknown_key_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unknown_key_shares(_wh(spark, tables_dir))


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.snapshot_profile(_wh(spark, tables_dir))


# Headline measures.
def current_bug_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.current_bug_counts(_wh(spark, tables_dir))


def resolution_day_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.resolution_day_means(_wh(spark, tables_dir))


def top_developer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.top_developer(_wh(spark, tables_dir))


def top_developer_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.top_developer_by_year(_wh(spark, tables_dir))


def top_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.top_os(_wh(spark, tables_dir))


def top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.top_category(_wh(spark, tables_dir))


def legacy_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.legacy_measures(_wh(spark, tables_dir))


def note_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.note_measures(_wh(spark, tables_dir))


def always_reproducible_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.always_reproducible_share(_wh(spark, tables_dir))


def open_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.open_today(_wh(spark, tables_dir))


def measures_for_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.measures_for_slice(_wh(spark, tables_dir))


# Reports by dimension.
def ever_fixed_by_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ever_fixed_by_assignee(_wh(spark, tables_dir))


def closed_by_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.closed_by_assignee(_wh(spark, tables_dir))


def resolved_by_developer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.resolved_by_developer(_wh(spark, tables_dir))


def resolution_time_by_developer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.resolution_time_by_developer(_wh(spark, tables_dir))


def assigned_by_developer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.assigned_by_developer(_wh(spark, tables_dir))


def developer_workload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.developer_workload_report(_wh(spark, tables_dir))


def bugs_by_reporter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_by_reporter(_wh(spark, tables_dir))


def top_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_reporters(_wh(spark, tables_dir))


def bugs_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_by_category(_wh(spark, tables_dir))


def open_vs_fixed_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.open_vs_fixed_by_category(_wh(spark, tables_dir))


def severity_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.severity_by_category(_wh(spark, tables_dir))


def component_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.component_health_report(_wh(spark, tables_dir))


def bugs_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_by_version(_wh(spark, tables_dir))


def correction_rate_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correction rate per product version; the flagship report."""
    return r.correction_rate_by_version(_wh(spark, tables_dir))


def fixed_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.fixed_by_version(_wh(spark, tables_dir))


def version_fix_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.version_fix_ratio(_wh(spark, tables_dir))


def release_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.release_quality_report(_wh(spark, tables_dir))


def reopened_after_fix_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product version: current bugs and those reopened after a fix."""
    return r.reopened_after_fix_by_version(_wh(spark, tables_dir))


def release_fix_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.release_fix_list(_wh(spark, tables_dir))


def measures_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.measures_by_project(_wh(spark, tables_dir))


def resolution_breakdown_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.resolution_breakdown_override(_wh(spark, tables_dir))


def bugs_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_by_os(_wh(spark, tables_dir))


def bugs_by_os_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_by_os_family(_wh(spark, tables_dir))


def bugs_rollup_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_rollup_os(_wh(spark, tables_dir))


def created_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.created_over_time(_wh(spark, tables_dir))


def created_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.created_by_week(_wh(spark, tables_dir))


def created_vs_resolved_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.created_vs_resolved_trend(_wh(spark, tables_dir))


def created_rollup_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.created_rollup_calendar(_wh(spark, tables_dir))


def bugs_cube_priority_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bugs_cube_priority_severity(_wh(spark, tables_dir))


def approx_distinct_reporters_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_distinct_reporters_by_month(_wh(spark, tables_dir))


def approx_distinct_bugs_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_distinct_bugs_by_project(_wh(spark, tables_dir))


def resolution_days_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.resolution_days_percentiles(_wh(spark, tables_dir))


def bug_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.bug_flags(_wh(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.kpi_summary(_wh(spark, tables_dir))


def measures_by_roles(spark: SparkSession, tables_dir: str, groups: Sequence[str] | None = None, filters: Sequence[role_measures.RoleFilter] | None = None) -> DataFrame:
    """Headline measures by any roles of the fact, under filters on any roles."""
    chosen = {k: v for k, v in (("groups", groups), ("filters", filters)) if v is not None}
    return role_measures.measures_by_roles(_wh(spark, tables_dir), **chosen)


# States, flows and periods.
def bug_state_lookup(spark: SparkSession, tables_dir: str, questions: DataFrame | None = None) -> DataFrame:
    """The state of each bug on the day that a question asks for."""
    return timelines.bug_state_lookup(_wh(spark, tables_dir), questions)


def backlog_flow_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open bugs of each category from one snapshot day to the next: opened, reopened, moved and resolved."""
    return timelines.backlog_flow_by_category(_wh(spark, tables_dir))


def time_to_resolution_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bugs still unresolved at each age, per severity."""
    return timelines.time_to_resolution_curve(_wh(spark, tables_dir))


def distinct_counts_any_period(spark: SparkSession, tables_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Estimated distinct bugs and reporters in any periods, from stored daily sketches."""
    return timelines.distinct_counts_any_period(_wh(spark, tables_dir), periods)


def duplicate_candidates(spark: SparkSession, tables_dir: str, most: int = 3) -> DataFrame:
    """For each bug new in the latest export, the known bugs worded most like it."""
    return duplicates.duplicate_candidates(_wh(spark, tables_dir), most)


# Report pages.
def dashboard_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visual of the five report pages as long (page, question, visual, label, measure, value) rows."""
    return dash.dashboard_pages(_wh(spark, tables_dir))


def report_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables (with row counts) and measures (with values) that each page's perspective offers."""
    return dash.report_perspectives(_wh(spark, tables_dir))


def unnamed_model_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's resolution rate and its empty placeholder measure."""
    return dash.unnamed_model_measures(_wh(spark, tables_dir))


# Jobs that write a warehouse. Each run takes a new folder below the session's
# shared checkpoint folder and returns the fact as stored there.
def bug_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole history from all exports, write the star (dimensions first) and read the fact back."""
    wh = _wh(spark, tables_dir)
    root = scratch_folder(spark, "backfill")
    write_warehouse(wh, root)
    return read_warehouse(spark, root).fact


def warehouse_required_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the empty star, load all exports into it and check its required columns."""
    return star_tables.warehouse_required_values(_wh(spark, tables_dir), scratch_folder(spark, "star"))


def _weekly_root(spark: SparkSession, tables_dir: str) -> str:
    root = scratch_folder(spark, "weekly")
    weekly_load(
        spark,
        read_dump_rows(spark, tables_dir),
        spark.read.parquet(table_path(tables_dir, "dump_listing")),
        spark.read.parquet(table_path(tables_dir, "held_files")),
        root,
    )
    return root


def weekly_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weekly load over the landing area and file index; return the stored fact."""
    return read_warehouse(spark, _weekly_root(spark, tables_dir)).fact


def snapshot_day_reload(spark: SparkSession, tables_dir: str, day: datetime.date | None = None, corrected: DataFrame | None = None) -> DataFrame:
    """Store the whole history, replace one day by its corrected export and return the mended fact.

    ``corrected`` has the shape of the raw lines. Without it the second latest day is
    replaced, by the lines of the latest one.
    """
    wh, root = _wh(spark, tables_dir), scratch_folder(spark, "reload")
    write_warehouse(wh, root)
    if corrected is None:
        days = hr.snapshot_days(wh)
        if len(days) > 1:
            raw = read_dump_rows(spark, tables_dir)
            day, corrected = days[-2], raw.where(day_from_text("file_name") == F.lit(days[-1]))
    if corrected is not None:
        reload_day(spark, corrected, day, root)
    return read_warehouse(spark, root).fact


def load_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exports as they landed, one run per date, and return what each run changed."""
    root = scratch_folder(spark, "runs")
    load_as_landed(spark, read_dump_rows(spark, tables_dir), root)
    return run_log(spark, root)


def fact_foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned fact keys of the warehouse that the weekly load writes."""
    wh = read_warehouse(spark, _weekly_root(spark, tables_dir))
    return q.fact_foreign_key_check(wh.fact, q.warehouse_dimensions(wh))
