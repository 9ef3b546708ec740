"""Reports over the validity intervals and the snapshot calendar.

Point-in-time questions ("what did the tracker look like on day d") read the
intervals. Counting the rows valid on each day does not need one row per
(bug, day): each history row adds +1 on the first day it covers and -1 after
the last, and a running sum over the ordered days gives the counts. Only the
reports that must return rows per day (or a minimum per day) expand rows onto
the days they cover.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import FACT_ROLES
from snapstar.functions.columns import count_where, key_to_date, safe_divide
from snapstar.operators.history import interval_bounds, rows_valid_on
from snapstar.plans.measures import assigned, is_fixed, is_resolved, labeled
from snapstar.plans.warehouse import Warehouse

def snapshot_days(wh: Warehouse) -> list[datetime.date]:
    """Distinct snapshot days of the cleaned rows, ascending (a short list)."""
    days = wh.staged.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    rows = days.collect()
    return sorted(r[0] for r in rows)


def _days_frame(wh: Warehouse, days: Sequence[datetime.date]) -> DataFrame:
    return wh.spark.createDataFrame([(i, d) for i, d in enumerate(days)], "idx int, snapshot_date date")


def daily_valid_counts(
    fact: DataFrame, days: Sequence[datetime.date], group_cols: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Per (day index, group): sums of 0/1 ``measures`` over rows valid on each day.

    Returns ``idx``, the group columns and one column per measure, for every
    day index and every group that occurs; counts may be 0.
    """
    ordered = sorted(set(days))
    n = len(ordered)
    arr = F.array(*[F.lit(d) for d in ordered])
    groups = list(group_cols) or ["_all"]
    b = fact.withColumn("_all", F.lit(0)) if not group_cols else fact
    vals = {k: F.coalesce(v, F.lit(False)).cast("long") for k, v in measures.items()}
    # Few different intervals occur, so the days are only looked up for their sums.
    b = b.select(*groups, "valid_from_id", "valid_to_id", *[v.alias(k) for k, v in vals.items()])
    b = interval_bounds(b.groupBy(*groups, "valid_from_id", "valid_to_id").agg(*[F.sum(k).alias(k) for k in vals]))
    lo = F.size(F.filter(arr, lambda x: x < F.col("valid_from")))
    hi = F.when(F.col("valid_to").isNull(), F.lit(n)).otherwise(F.size(F.filter(arr, lambda x: x <= F.col("valid_to"))))
    events = b.select(*groups, lo.alias("_lo"), hi.alias("_hi"), *vals).where(F.col("_hi") > F.col("_lo"))
    events = events.select(
        *groups,
        F.explode(F.array(F.struct(F.col("_lo").alias("idx"), F.lit(1).alias("sign")),
                          F.struct(F.col("_hi").alias("idx"), F.lit(-1).alias("sign")))).alias("e"),
        *vals,
    ).where(F.col("e.idx") < n)
    per = events.groupBy(*groups, F.col("e.idx").alias("idx")).agg(
        *[F.sum(F.col(k) * F.col("e.sign")).alias(k) for k in vals]
    )
    grid = per.select(*groups).distinct().withColumn("idx", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    full = grid.join(per, groups + ["idx"], "left").fillna(0, subset=list(vals))
    upto = Window.partitionBy(*groups).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    out = full.select(*groups, "idx", *[F.sum(k).over(upto).cast("long").alias(k) for k in vals])
    return out.drop("_all") if not group_cols else out


def history_interval_check(wh: Warehouse) -> DataFrame:
    """Per bug: versions, current rows, first and last start, gaps and overlapping pairs.

    Gaps compare each row with the previous one (``lag``). Overlaps count the
    pairs of one bug's intervals sharing a day, with open ends running forever,
    using array functions over the bug's own intervals (one per snapshot day)
    so no pair is ever emitted as a row.
    """
    b = interval_bounds(wh.fact)
    by_start = Window.partitionBy("bug_id").orderBy("valid_from")
    prev_to = F.lag("valid_to").over(by_start)
    has_prev = F.lag("valid_from").over(by_start).isNotNull()
    gap = has_prev & (prev_to.isNull() | (F.col("valid_from") != F.date_add(prev_to, 1)))
    b = b.withColumn("_gap", gap)
    per = b.groupBy("bug_id").agg(
        F.count(F.lit(1)).alias("versions"),
        count_where(F.col("is_current")).alias("current_rows"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        count_where(F.col("_gap")).alias("gaps"),
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to"))).alias("_iv"),
    )
    # Later intervals of the sorted list that begin before this one ends.
    inside = lambda x, i: F.size(F.filter("_iv", lambda y, j: (j > i) & (x["valid_to"].isNull() | (y["valid_from"] <= x["valid_to"]))))
    overlaps = F.aggregate(F.transform("_iv", inside), F.lit(0), lambda total, n: total + n)
    return per.select(
        "bug_id",
        F.col("versions").cast("long"),
        F.col("current_rows").cast("long"),
        "first_valid_from",
        "last_valid_from",
        F.col("gaps").cast("long"),
        overlaps.cast("long").alias("overlaps"),
    )


def _presence(wh: Warehouse) -> DataFrame:
    return wh.kept.select("bug_id", "snapshot_date").distinct()


def bug_presence_gaps(wh: Warehouse) -> DataFrame:
    """Per bug: first and last export, exports seen and skipped, and absence from the latest."""
    days = snapshot_days(wh)
    arr = F.array(*[F.lit(d) for d in days])
    latest = days[-1] if days else None
    per = _presence(wh).groupBy("bug_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots_seen"),
    )
    span = F.array_position(arr, F.col("last_seen")) - F.array_position(arr, F.col("first_seen")) + 1
    return per.select(
        "bug_id",
        "first_seen",
        "last_seen",
        F.col("snapshots_seen").cast("long"),
        (span - F.col("snapshots_seen")).cast("long").alias("snapshots_missed"),
        (F.col("last_seen") < F.lit(latest)).alias("absent_from_latest"),
    )


def snapshot_delta_counts(wh: Warehouse) -> DataFrame:
    """Per snapshot day: bugs present, new, back after a gap, missing since the previous day, known."""
    days = snapshot_days(wh)
    n = len(days)
    arr = F.array(*[F.lit(d) for d in days])
    pres = _presence(wh).withColumn("idx", (F.array_position(arr, F.col("snapshot_date")) - 1).cast("int"))
    by_bug = Window.partitionBy("bug_id").orderBy("idx")
    pres = pres.withColumn("_prev", F.lag("idx").over(by_bug)).withColumn("_next", F.lead("idx").over(by_bug))
    today = pres.groupBy("idx").agg(
        F.count(F.lit(1)).alias("bugs_present"),
        count_where(F.col("_prev").isNull()).alias("bugs_new"),
        count_where(F.col("_prev") < F.col("idx") - 1).alias("bugs_returning"),
    )
    # A bug present on day i but not on day i + 1 is missing on day i + 1.
    missing = (
        pres.where((F.col("idx") + 1 < n) & (F.col("_next").isNull() | (F.col("_next") > F.col("idx") + 1)))
        .groupBy((F.col("idx") + 1).alias("idx"))
        .agg(F.count(F.lit(1)).alias("bugs_missing"))
    )
    base = _days_frame(wh, days)
    out = base.join(today, "idx", "left").join(missing, "idx", "left").fillna(0, subset=["bugs_present", "bugs_new", "bugs_returning", "bugs_missing"])
    upto = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "snapshot_date",
        *[F.col(c).cast("long").alias(c) for c in ("bugs_present", "bugs_new", "bugs_returning", "bugs_missing")],
        F.sum("bugs_new").over(upto).cast("long").alias("bugs_known"),
    )


def load_audit(wh: Warehouse) -> DataFrame:
    """Per snapshot day: history rows inserted, rows closed by that load, rows quarantined, new bugs."""
    days = snapshot_days(wh)
    by_bug = Window.partitionBy("bug_id").orderBy("valid_from_id")
    f = wh.fact.withColumn("_first", F.lag("valid_from_id").over(by_bug).isNull())
    ins = f.groupBy(key_to_date("valid_from_id").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows_inserted"),
        count_where(~F.col("_first")).alias("rows_closed"),
        count_where(F.col("_first")).alias("bugs_new"),
    )
    quarantined_groups = wh.report.select("bug_id", "snapshot_date").distinct()
    quar = (
        wh.staged.join(quarantined_groups, ["bug_id", "snapshot_date"], "left_semi")
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
    )
    base = _days_frame(wh, days).select("snapshot_date")
    out = base.join(ins, "snapshot_date", "left").join(quar, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_inserted", "rows_closed", "rows_quarantined", "bugs_new")],
    )


def bugs_as_of(wh: Warehouse, days: Sequence[datetime.date] | None = None) -> DataFrame:
    """The state of every bug on each given day (default: every snapshot day)."""
    days = list(days) if days is not None else snapshot_days(wh)
    rows = rows_valid_on(wh.fact, days)
    named = labeled(wh, ["status", "resolution", "assignee"], fact=rows)
    return named.select(
        "as_of_date",
        "bug_id",
        "valid_from",
        F.col("status_name").alias("status"),
        F.col("resolution_name").alias("resolution"),
        F.col("assignee_name").alias("assignee"),
    )


def status_mix_by_snapshot(wh: Warehouse) -> DataFrame:
    """Per snapshot day and workflow status: bugs in that state and their share of the day."""
    days = snapshot_days(wh)
    counts = daily_valid_counts(wh.fact, days, ["status_id"], {"bugs": F.lit(True)})
    counts = counts.where(F.col("bugs") > 0)
    day_total = Window.partitionBy("idx")
    out = counts.join(_days_frame(wh, days), "idx").join(wh.lookup("status", "status", with_key=False), "status_id")
    return out.select(
        "snapshot_date",
        "status_name",
        F.col("bugs").cast("long"),
        safe_divide(F.col("bugs"), F.sum("bugs").over(day_total)).alias("share"),
    )


def weekly_kpi_trend(wh: Warehouse) -> DataFrame:
    """The headline measures as they stood after each weekly snapshot."""
    days = snapshot_days(wh)
    f = labeled(wh, ["resolution"])
    measures = {
        "bugs_current": F.lit(True),
        "bugs_open": ~is_resolved(),
        "bugs_resolved": is_resolved(),
        "bugs_fixed": is_fixed(),
        "bugs_assigned": assigned(),
    }
    counts = daily_valid_counts(f, days, [], measures)
    arr = F.array(*[F.lit(d) for d in days])
    started = (
        wh.fact.groupBy(F.size(F.filter(arr, lambda x: x < key_to_date("valid_from_id"))).alias("idx"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    base = _days_frame(wh, days)
    upto = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    hist = base.join(started, "idx", "left").select("idx", F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(upto).alias("history_rows_to_date"))
    out = base.join(counts, "idx", "left").join(hist, "idx", "left")
    return out.select(
        "snapshot_date",
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in measures],
        safe_divide(F.coalesce(F.col("bugs_resolved"), F.lit(0)), F.coalesce(F.col("bugs_current"), F.lit(0))).alias("correction_rate"),
        F.col("history_rows_to_date").cast("long"),
    )


def assignee_backlog_as_of(wh: Warehouse) -> DataFrame:
    """Open backlog per assignee member on each snapshot day, with the oldest submission."""
    days = snapshot_days(wh)
    open_rows = labeled(wh, ["resolution"]).where(~is_resolved())
    rows = rows_valid_on(open_rows, days)
    per = rows.groupBy(F.col("as_of_date").alias("snapshot_date"), "assignee_id").agg(
        F.count(F.lit(1)).alias("open_bugs"), F.min(key_to_date("date_submitted_id")).alias("oldest_submitted")
    )
    return per.join(wh.lookup("user", "assignee", with_key=False), "assignee_id").select(
        "snapshot_date",
        F.col("assignee_id").alias("user_id"),
        F.col("assignee_name").alias("user_name"),
        F.col("open_bugs").cast("long"),
        "oldest_submitted",
    )


def history_star_view(wh: Warehouse) -> DataFrame:
    """Every history row with the names of its default roles, as the reporting layer reads it."""
    roles = ["project", "assignee", "priority", "severity", "reproducibility", "product_version", "category", "resolution"]
    f = labeled(wh, roles)
    os = wh.os_lookup().select("os_id", "os_platform", "os_name", "os_version")
    f = f.join(os, "os_id", "left")
    return f.select(
        "bug_id",
        key_to_date("valid_from_id").alias("valid_from"),
        key_to_date("valid_to_id").alias("valid_to"),
        "is_current",
        F.coalesce(key_to_date("date_submitted_id"), F.lit(datetime.date(1900, 1, 1))).alias("date_submitted"),
        F.col("project_name").alias("project"),
        F.col("assignee_name").alias("assignee"),
        F.col("priority_name").alias("priority"),
        F.col("severity_name").alias("severity"),
        F.col("reproducibility_name").alias("reproducibility"),
        F.col("product_version_name").alias("product_version"),
        F.col("category_name").alias("category"),
        "os_platform",
        "os_name",
        "os_version",
        F.col("resolution_name").alias("resolution"),
        "summary",
    )


def current_bug_state(wh: Warehouse) -> DataFrame:
    """The latest known state of every bug with the names of all its roles."""
    cur = wh.fact.where(F.col("is_current"))
    f = labeled(wh, list(FACT_ROLES), fact=cur)
    f = f.join(wh.os_lookup().select("os_id", "os_name"), "os_id", "left")
    return f.select(
        "bug_id",
        key_to_date("valid_from_id").alias("valid_from"),
        *[F.col(f"{r}_name").alias(r) for r in ("reporter", "assignee", "project", "priority", "severity", "reproducibility", "product_version", "fixed_version", "category")],
        "os_name",
        *[F.col(f"{r}_name").alias(r) for r in ("view_status", "status", "resolution")],
        key_to_date("date_submitted_id").alias("date_submitted"),
        key_to_date("date_updated_id").alias("date_updated"),
        "summary",
    )
