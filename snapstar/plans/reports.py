"""Reports that break the measures down by a dimension role.

Each report aggregates the fact on the key of one role first and joins the
(small) dimension afterwards, so names are attached to one row per member
instead of to every fact row. Ranks over a whole report come from a small
table of distinct values (``with_rank``) and shares from one total, so no
window collects every group into one task; ranks and shares inside a
category use windows partitioned by the category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import OS_FAMILY_OTHER, OS_FAMILY_RULES
from snapstar.functions.columns import count_where, distinct_where, key_to_calendar_date, key_to_date, safe_divide
from snapstar.plans.measures import (
    assigned,
    current,
    days,
    is_always,
    is_closed,
    is_fixed,
    is_resolved,
    headline_measures,
    labeled,
    rank_by,
    with_rank,
    with_share,
    submission_month,
    submission_year,
)
from snapstar.plans.warehouse import Warehouse

def is_fixed_exactly() -> Column:
    return F.col("resolution_key") == "fixed"


def is_reopened() -> Column:
    return F.col("resolution_key") == "reopened"


def _longs(*names: str) -> list[Column]:
    return [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]


def _member_names(wh: Warehouse, family: str, role: str) -> DataFrame:
    return wh.lookup(family, role, with_key=False)


# ---------------------------------------------------------------- developers


def ever_fixed_by_assignee(wh: Warehouse) -> DataFrame:
    """Per assignee member (key 0 included): bugs ever marked exactly 'fixed' under them."""
    f = labeled(wh, ["resolution"]).where(is_fixed_exactly())
    per = f.groupBy("assignee_id").agg(F.count_distinct("bug_id").alias("bugs_ever_fixed"))
    return per.join(_member_names(wh, "user", "assignee"), "assignee_id").select(
        F.col("assignee_id").alias("user_id"), F.col("assignee_name").alias("user_name"), *_longs("bugs_ever_fixed")
    )


def closed_by_assignee(wh: Warehouse) -> DataFrame:
    """Per assignee member with a current bug: current bugs in the closed set, and all current bugs."""
    f = labeled(wh, ["resolution"]).where(current())
    per = f.groupBy("assignee_id").agg(count_where(is_closed()).alias("bugs_closed"), F.count(F.lit(1)).alias("bugs_current"))
    return per.join(_member_names(wh, "user", "assignee"), "assignee_id").select(
        F.col("assignee_id").alias("user_id"), F.col("assignee_name").alias("user_name"), *_longs("bugs_closed", "bugs_current")
    )


def resolved_by_developer(wh: Warehouse) -> DataFrame:
    """Developers (key 0 excluded) ranked by current resolved bugs assigned to them."""
    f = labeled(wh, ["resolution"]).where(current() & is_resolved() & assigned())
    per = f.groupBy("assignee_id").agg(F.count(F.lit(1)).alias("bugs_resolved"))
    out = per.join(_member_names(wh, "user", "assignee"), "assignee_id").select(
        F.col("assignee_id").alias("user_id"), F.col("assignee_name").alias("user_name"), *_longs("bugs_resolved")
    )
    return with_rank(out, "bugs_resolved").select("user_id", "user_name", "bugs_resolved", "rank")


def resolution_time_by_developer(wh: Warehouse) -> DataFrame:
    """Mean resolution days per assignee member over their current fixed bugs."""
    f = labeled(wh, ["resolution"]).where(current() & is_fixed())
    per = f.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("fixed_bugs"), F.count(days()).alias("rows_used"), F.avg(days()).alias("avg_resolution_days")
    )
    return per.join(_member_names(wh, "user", "assignee"), "assignee_id").select(
        F.col("assignee_id").alias("user_id"),
        F.col("assignee_name").alias("user_name"),
        *_longs("fixed_bugs", "rows_used"),
        "avg_resolution_days",
    )


def assigned_by_developer(wh: Warehouse) -> DataFrame:
    """Per assignee member with a current bug: assigned and open current bugs, share of all assigned."""
    f = labeled(wh, ["resolution"]).where(current())
    per = f.groupBy("assignee_id").agg(
        count_where(assigned()).alias("bugs_assigned"), count_where(~is_resolved()).alias("bugs_open")
    )
    out = per.join(_member_names(wh, "user", "assignee"), "assignee_id").select(
        F.col("assignee_id").alias("user_id"), F.col("assignee_name").alias("user_name"), *_longs("bugs_assigned", "bugs_open")
    )
    return with_share(out, "bugs_assigned")


def developer_workload_report(wh: Warehouse) -> DataFrame:
    """Per developer (key 0 excluded) with any history: current workload, fix time, bugs ever fixed."""
    f = labeled(wh, ["resolution"]).where(assigned())
    per = f.groupBy("assignee_id").agg(
        count_where(current()).alias("bugs_assigned"),
        count_where(current() & ~is_resolved()).alias("bugs_open"),
        count_where(current() & is_resolved()).alias("bugs_resolved"),
        count_where(current() & is_fixed()).alias("bugs_fixed"),
        F.avg(F.when(current() & is_fixed(), days())).alias("avg_resolution_days"),
        distinct_where("bug_id", is_fixed_exactly()).alias("bugs_ever_fixed"),
    )
    return per.join(_member_names(wh, "user", "assignee"), "assignee_id").select(
        F.col("assignee_id").alias("user_id"),
        F.col("assignee_name").alias("user_name"),
        *_longs("bugs_assigned", "bugs_open", "bugs_resolved", "bugs_fixed"),
        "avg_resolution_days",
        *_longs("bugs_ever_fixed"),
    )


def bugs_by_reporter(wh: Warehouse) -> DataFrame:
    """Per reporter member (reporter role) with any history: current, open and ever-reported bugs."""
    f = labeled(wh, ["resolution"])
    per = f.groupBy("reporter_id").agg(
        count_where(current()).alias("bugs_current"),
        count_where(current() & ~is_resolved()).alias("bugs_open"),
        F.count_distinct("bug_id").alias("bugs_ever"),
    )
    return per.join(_member_names(wh, "user", "reporter"), "reporter_id").select(
        F.col("reporter_id").alias("user_id"),
        F.col("reporter_name").alias("user_name"),
        *_longs("bugs_current", "bugs_open", "bugs_ever"),
    )


def top_reporters(wh: Warehouse, n: int = 10) -> DataFrame:
    """Reporters with the most current bugs; every reporter tied at the cut-off rank is kept."""
    per = wh.fact.where(current()).groupBy("reporter_id").agg(F.count(F.lit(1)).alias("bugs_current"))
    ranked = with_rank(per, "bugs_current").where(F.col("rank") <= n)
    return ranked.join(_member_names(wh, "user", "reporter"), "reporter_id").select(
        F.col("reporter_id").alias("user_id"), F.col("reporter_name").alias("user_name"), *_longs("bugs_current"), "rank"
    )


# ---------------------------------------------------------------- categories


def bugs_by_category(wh: Warehouse) -> DataFrame:
    """Categories ranked by current bugs, with their share of all current bugs."""
    per = wh.fact.where(current()).groupBy("category_id").agg(F.count(F.lit(1)).alias("bugs_created"))
    out = per.join(_member_names(wh, "category", "category"), "category_id").select(
        "category_id", "category_name", *_longs("bugs_created")
    )
    out = with_rank(with_share(out, "bugs_created"), "bugs_created")
    return out.select("category_id", "category_name", "bugs_created", "share", "rank")


def open_vs_fixed_by_category(wh: Warehouse) -> DataFrame:
    """Per category: current open bugs against current fixed bugs."""
    f = labeled(wh, ["resolution"]).where(current())
    per = f.groupBy("category_id").agg(count_where(~is_resolved()).alias("bugs_open"), count_where(is_fixed()).alias("bugs_fixed"))
    return per.join(_member_names(wh, "category", "category"), "category_id").select(
        "category_id", "category_name", *_longs("bugs_open", "bugs_fixed"),
        safe_divide("bugs_open", "bugs_fixed").alias("open_fixed_ratio"),
    )


def severity_by_category(wh: Warehouse) -> DataFrame:
    """Severities within each category: current bugs, share of the category and rank."""
    per = wh.fact.where(current()).groupBy("category_id", "severity_id").agg(F.count(F.lit(1)).alias("bugs"))
    named = per.join(_member_names(wh, "category", "category"), "category_id").join(
        _member_names(wh, "severity", "severity"), "severity_id"
    )
    in_category = Window.partitionBy("category_id")
    return named.select(
        "category_name",
        "severity_name",
        *_longs("bugs"),
        safe_divide(F.col("bugs"), F.sum("bugs").over(in_category)).alias("share"),
        rank_by("bugs", "category_id").alias("rank"),
    )


def component_health_report(wh: Warehouse) -> DataFrame:
    """Per category with a current bug: open, fixed and reopened bugs, ratio, fix time and top severity."""
    f = labeled(wh, ["resolution"]).where(current())
    per = f.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("bugs_current"),
        count_where(~is_resolved()).alias("bugs_open"),
        count_where(is_fixed()).alias("bugs_fixed"),
        count_where(is_reopened()).alias("bugs_reopened"),
        F.avg(F.when(is_fixed(), days())).alias("avg_resolution_days"),
    )
    sev = (
        f.groupBy("category_id", "severity_id").agg(F.count(F.lit(1)).alias("n"))
        .join(_member_names(wh, "severity", "severity"), "severity_id")
        .groupBy("category_id")
        .agg(F.max("n").alias("_best"), F.collect_list(F.struct("n", "severity_name")).alias("_all"))
    )
    # The list holds one entry per severity of the category: bounded by the dimension.
    top = F.array_min(F.transform(F.filter(F.col("_all"), lambda x: x["n"] == F.col("_best")), lambda x: x["severity_name"]))
    sev = sev.select("category_id", top.alias("top_severity"))
    return per.join(sev, "category_id", "left").join(_member_names(wh, "category", "category"), "category_id").select(
        "category_id", "category_name",
        *_longs("bugs_current", "bugs_open", "bugs_fixed", "bugs_reopened"),
        safe_divide("bugs_open", "bugs_fixed").alias("open_fixed_ratio"),
        "avg_resolution_days",
        "top_severity",
    )


# ---------------------------------------------------------------- versions


def bugs_by_version(wh: Warehouse) -> DataFrame:
    """Product versions ranked by the current bugs reported against them."""
    per = wh.fact.where(current()).groupBy("product_version_id").agg(F.count(F.lit(1)).alias("bugs_created"))
    out = per.join(_member_names(wh, "version", "product_version"), "product_version_id").select(
        F.col("product_version_id").alias("version_id"), F.col("product_version_name").alias("version_name"), *_longs("bugs_created")
    )
    return with_rank(out, "bugs_created").select("version_id", "version_name", "bugs_created", "rank")


def correction_rate_by_version(wh: Warehouse) -> DataFrame:
    """Per product version: current bugs, current resolved bugs and their ratio."""
    f = labeled(wh, ["resolution"]).where(current())
    per = f.groupBy("product_version_id").agg(F.count(F.lit(1)).alias("bugs_created"), count_where(is_resolved()).alias("bugs_resolved"))
    return per.join(_member_names(wh, "version", "product_version"), "product_version_id").select(
        F.col("product_version_id").alias("version_id"),
        F.col("product_version_name").alias("version_name"),
        *_longs("bugs_created", "bugs_resolved"),
        safe_divide("bugs_resolved", "bugs_created").alias("correction_rate"),
    )


def _fixed_in_version(wh: Warehouse) -> DataFrame:
    """Distinct bugs with any history row fixed in a version (key 0 left out), by version key."""
    return (
        wh.fact.where(F.col("fixed_version_id") != 0)
        .groupBy(F.col("fixed_version_id").alias("version_id"))
        .agg(F.count_distinct("bug_id").alias("fixed_in_version"))
    )


def fixed_by_version(wh: Warehouse) -> DataFrame:
    """Per version: current fixed bugs reported against it beside bugs ever fixed in it."""
    f = labeled(wh, ["resolution"]).where(current() & is_fixed())
    fixed = f.groupBy(F.col("product_version_id").alias("version_id")).agg(F.count(F.lit(1)).alias("bugs_fixed"))
    both = fixed.join(_fixed_in_version(wh), "version_id", "full")
    names = _member_names(wh, "version", "version")
    out = both.join(names, "version_id").select("version_id", "version_name", *_longs("bugs_fixed", "fixed_in_version"))
    out = out.where((F.col("bugs_fixed") > 0) | (F.col("fixed_in_version") > 0))
    return with_rank(out, "bugs_fixed").select("version_id", "version_name", "bugs_fixed", "fixed_in_version", "rank")


def version_fix_ratio(wh: Warehouse) -> DataFrame:
    """Per version (key 0 left out): bugs fixed in it against bugs reported against it."""
    reported = (
        wh.fact.where(F.col("product_version_id") != 0)
        .groupBy(F.col("product_version_id").alias("version_id"))
        .agg(F.count_distinct("bug_id").alias("reported_against"))
    )
    fixed = _fixed_in_version(wh).withColumnRenamed("fixed_in_version", "fixed_in")
    both = fixed.join(reported, "version_id", "full")
    return both.join(_member_names(wh, "version", "version"), "version_id").select(
        "version_id", "version_name", *_longs("fixed_in", "reported_against"),
        safe_divide(F.coalesce(F.col("fixed_in"), F.lit(0)), F.coalesce(F.col("reported_against"), F.lit(0))).alias("fix_ratio"),
    )


def release_quality_report(wh: Warehouse) -> DataFrame:
    """Release quality per product version: counts, correction rate, fix time and fixed-in bugs."""
    f = labeled(wh, ["resolution"]).where(current())
    per = f.groupBy(F.col("product_version_id").alias("version_id")).agg(
        F.count(F.lit(1)).alias("bugs_created"),
        count_where(~is_resolved()).alias("bugs_open"),
        count_where(is_resolved()).alias("bugs_resolved"),
        count_where(is_fixed()).alias("bugs_fixed"),
        F.avg(F.when(is_fixed(), days())).alias("avg_resolution_days"),
    )
    both = per.join(_fixed_in_version(wh), "version_id", "full")
    return both.join(_member_names(wh, "version", "version"), "version_id").select(
        "version_id", "version_name",
        *_longs("bugs_created", "bugs_open", "bugs_resolved", "bugs_fixed"),
        safe_divide(F.coalesce(F.col("bugs_resolved"), F.lit(0)), F.coalesce(F.col("bugs_created"), F.lit(0))).alias("correction_rate"),
        "avg_resolution_days",
        *_longs("fixed_in_version"),
    )


def release_fix_list(wh: Warehouse) -> DataFrame:
    """Release notes: current bugs recorded as fixed in a version, with the day they became so.

    ``fixed_since`` starts the bug's last unbroken run of history rows that all
    carry the current fixed version and a fixed resolution. One window over the
    bug's rows (one per snapshot day) finds the last row breaking the run.
    """
    f = labeled(wh, ["resolution"])
    whole = Window.partitionBy("bug_id")
    cur_version = F.max(F.when(current(), F.col("fixed_version_id"))).over(whole)
    in_run = (F.col("fixed_version_id") == cur_version) & is_fixed()
    last_break = F.max(F.when(~in_run, F.col("valid_from_id"))).over(whole)
    run_start = F.min(F.when(last_break.isNull() | (F.col("valid_from_id") > last_break), F.col("valid_from_id"))).over(whole)
    rows = f.withColumn("_since", run_start)
    picked = rows.where(current() & (F.col("fixed_version_id") != 0) & is_fixed())
    return (
        picked.join(_member_names(wh, "version", "fixed_version"), "fixed_version_id")
        .join(_member_names(wh, "user", "reporter"), "reporter_id")
        .select(
            F.col("fixed_version_id").alias("version_id"),
            F.col("fixed_version_name").alias("version_name"),
            "bug_id",
            "summary",
            F.col("resolution_name").alias("resolution"),
            F.col("reporter_name").alias("reporter"),
            key_to_date("_since").alias("fixed_since"),
        )
    )


# ---------------------------------------------------------------- projects and resolutions


def measures_by_project(wh: Warehouse) -> DataFrame:
    """Headline measures per project member with any history, each with its own filter."""
    f = labeled(wh, ["resolution", "reproducibility"])
    m = headline_measures()
    per = f.groupBy("project_id").agg(
        *[m[k].alias(k) for k in ("bugs_current", "bugs_assigned", "bugs_open", "bugs_resolved", "bugs_fixed")],
        F.avg(F.when(current() & is_fixed(), days())).alias("avg_resolution_days"),
        distinct_where("bug_id", is_always()).alias("always_reproducible"),
    )
    return per.join(_member_names(wh, "project", "project"), "project_id").select(
        "project_id", "project_name",
        *_longs("bugs_current", "bugs_assigned", "bugs_open", "bugs_resolved", "bugs_fixed"),
        safe_divide("bugs_resolved", "bugs_current").alias("correction_rate"),
        "avg_resolution_days",
        *_longs("always_reproducible"),
    )


def resolution_breakdown_override(wh: Warehouse) -> DataFrame:
    """Current bugs per resolution; measures with their own resolution filter repeat whole-fact totals.

    Those measures ignore the grouping on the same column. Every current row
    lies in exactly one shown group, so each total is the sum of per-group
    counts over all groups; a bug ever marked 'always' is counted on its
    current row, found with a window over the bug's own rows.
    """
    f = labeled(wh, ["resolution", "reproducibility"])
    f = f.withColumn("_ever_always", F.max(is_always()).over(Window.partitionBy("bug_id"))).where(current())
    per = f.groupBy("resolution_id").agg(
        F.count(F.lit(1)).alias("bugs_current"),
        count_where(~is_resolved()).alias("_open"),
        count_where(is_resolved()).alias("_resolved"),
        count_where(is_fixed()).alias("_fixed"),
        count_where(is_resolved() & assigned()).alias("_resolved_assigned"),
        count_where(F.col("_ever_always")).alias("_always"),
    )
    every_group = Window.partitionBy()
    totals = {
        "bugs_open": "_open",
        "bugs_resolved": "_resolved",
        "bugs_fixed": "_fixed",
        "bugs_resolved_assigned": "_resolved_assigned",
        "always_reproducible": "_always",
    }
    return per.join(_member_names(wh, "status", "resolution"), "resolution_id").select(
        "resolution_id", "resolution_name", *_longs("bugs_current"),
        *[F.sum(src).over(every_group).cast("long").alias(name) for name, src in totals.items()],
    )


# ---------------------------------------------------------------- operating systems


def bugs_by_os(wh: Warehouse) -> DataFrame:
    """OS names ranked by current bugs; unknown names form one 'Unknown' group."""
    os = wh.os_lookup()
    per = wh.fact.where(current()).join(os.select("os_id", "os_name_key"), "os_id").groupBy("os_name_key").agg(
        F.count(F.lit(1)).alias("bugs")
    )
    shown = os.groupBy("os_name_key").agg(F.min("os_name").alias("_shown"))
    out = per.join(shown, "os_name_key", "left").select(
        F.when(F.col("os_name_key") == "unknown", F.lit("Unknown")).otherwise(F.col("_shown")).alias("os_name"),
        *_longs("bugs"),
    )
    return with_rank(out, "bugs").select("os_name", "bugs", "rank")


def os_family(name_key: Column, rules=OS_FAMILY_RULES, other: str = OS_FAMILY_OTHER) -> Column:
    """OS family of a name match key: first matching rule, 'unknown' for unknown names."""
    expr = F.when(name_key == "unknown", F.lit("unknown"))
    for family, needles in rules:
        cond = None
        for needle in needles:
            c = name_key.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(other))


def bugs_by_os_family(wh: Warehouse, rules=OS_FAMILY_RULES) -> DataFrame:
    """Current bugs per OS family (Windows, macOS, Linux, other, unknown) and their share."""
    rows = wh.fact.where(current()).join(wh.os_lookup().select("os_id", "os_name_key"), "os_id")
    per = rows.groupBy(os_family(F.col("os_name_key"), rules).alias("family")).agg(F.count(F.lit(1)).alias("bugs"))
    return with_share(per.select("family", *_longs("bugs")), "bugs")


def bugs_rollup_os(wh: Warehouse) -> DataFrame:
    """Bugs by platform > OS > version with subtotals; groups compare by match key.

    The history is first reduced to one row per bug and system, which the subtotals then copy.
    """
    per_bug = wh.fact.groupBy("os_id", "bug_id").agg(count_where(current()).alias("_current"), F.count(F.lit(1)).alias("_rows"))
    rows = per_bug.join(wh.os_lookup(), "os_id")
    keys = ["os_platform_key", "os_name_key", "os_version_key"]
    agg = rows.rollup(*keys).agg(
        F.grouping_id().alias("level"),
        F.min("os_platform").alias("os_platform"),
        F.min("os_name").alias("os_name"),
        F.min("os_version").alias("os_version"),
        F.sum("_current").alias("bugs_current"),
        F.sum("_rows").alias("history_rows"),
        F.count_distinct("bug_id").alias("distinct_bugs"),
    )
    lv = F.col("level")
    return agg.select(
        F.when(lv < 7, F.col("os_platform")).alias("os_platform"),
        F.when(lv < 3, F.col("os_name")).alias("os_name"),
        F.when(lv < 1, F.col("os_version")).alias("os_version"),
        lv.cast("int").alias("level"),
        *_longs("bugs_current", "history_rows", "distinct_bugs"),
    )


# ---------------------------------------------------------------- calendar and cubes


def created_over_time(wh: Warehouse) -> DataFrame:
    """Current bugs per submission month, with the running total."""
    per = wh.fact.where(current()).groupBy(submission_year().alias("year"), submission_month().alias("month")).agg(
        F.count(F.lit(1)).alias("bugs_created")
    )
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("year", "month", *_longs("bugs_created"), F.sum("bugs_created").over(running).cast("long").alias("bugs_created_to_date"))


def created_by_week(wh: Warehouse) -> DataFrame:
    """Current bugs per ISO week of submission, with the running total; unknown days count as 1900-01-01."""
    day = F.coalesce(key_to_date("date_submitted_id"), F.lit("1900-01-01").cast("date"))
    weeks = wh.fact.where(current()).groupBy(F.trunc(day, "week").alias("week_start")).agg(F.count(F.lit(1)).alias("bugs_created"))
    running = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.select(
        F.extract(F.lit("YEAROFWEEK"), "week_start").cast("int").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "week_start",
        *_longs("bugs_created"),
        F.sum("bugs_created").over(running).cast("long").alias("bugs_created_to_date"),
    )


def created_vs_resolved_trend(wh: Warehouse) -> DataFrame:
    """Per month: bugs created by submission date beside closed bugs by update date."""
    f = labeled(wh, ["resolution"])
    created = f.groupBy(submission_year().alias("year"), submission_month().alias("month")).agg(
        F.count_distinct("bug_id").alias("bugs_created")
    )
    resolved = f.where(is_closed()).groupBy(
        submission_year("date_updated_id").alias("year"), submission_month("date_updated_id").alias("month")
    ).agg(F.count_distinct("bug_id").alias("bugs_resolved"))
    both = created.join(resolved, ["year", "month"], "full")
    return both.select("year", "month", *_longs("bugs_created", "bugs_resolved")).where(
        (F.col("bugs_created") > 0) | (F.col("bugs_resolved") > 0)
    )


def created_rollup_calendar(wh: Warehouse) -> DataFrame:
    """Current bugs created, open and resolved by submission year > month > day, with subtotals."""
    f = labeled(wh, ["resolution"]).where(current())
    d = key_to_calendar_date("date_submitted_id")
    f = f.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d))
    agg = f.rollup("year", "month", "day").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("bugs_created"),
        count_where(~is_resolved()).alias("bugs_open"),
        count_where(is_resolved()).alias("bugs_resolved"),
    )
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"), F.col("level").cast("int"),
        *_longs("bugs_created", "bugs_open", "bugs_resolved"),
    )


def bugs_cube_priority_severity(wh: Warehouse) -> DataFrame:
    """Current and open bugs over every combination of priority, severity and reproducibility."""
    f = labeled(wh, ["resolution", "priority", "severity", "reproducibility"]).where(current())
    agg = f.cube("priority_name", "severity_name", "reproducibility_name").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("bugs_current"), count_where(~is_resolved()).alias("bugs_open")
    )
    return agg.select(
        F.col("priority_name").alias("priority"),
        F.col("severity_name").alias("severity"),
        F.col("reproducibility_name").alias("reproducibility"),
        F.col("level").cast("int"),
        *_longs("bugs_current", "bugs_open"),
    )


# ---------------------------------------------------------------- approximate


def approx_distinct_reporters_by_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporters per submission month (HyperLogLog++, relative error ``rsd``)."""
    return wh.fact.groupBy(submission_year().alias("year"), submission_month().alias("month")).agg(
        F.approx_count_distinct("reporter_id", rsd).cast("double").alias("reporters_estimate")
    )


def approx_distinct_bugs_by_project(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bugs ever seen per project member."""
    per = wh.fact.groupBy("project_id").agg(F.approx_count_distinct("bug_id", rsd).cast("double").alias("bugs_estimate"))
    return per.join(_member_names(wh, "project", "project"), "project_id").select("project_id", "project_name", "bugs_estimate")


def resolution_days_percentiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per category, exact count and max."""
    f = labeled(wh, ["resolution"]).where(current() & is_fixed()).withColumn("_days", days()).where(F.col("_days").isNotNull())
    per = f.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_days", 0.5, accuracy).alias("p50_days"),
        F.percentile_approx("_days", 0.9, accuracy).alias("p90_days"),
        F.max("_days").alias("max_days"),
    )
    return per.join(_member_names(wh, "category", "category"), "category_id").select(
        "category_name", *_longs("n"),
        F.col("p50_days").cast("int"), F.col("p90_days").cast("int"), F.col("max_days").cast("int"),
    )


# ---------------------------------------------------------------- modelling flags


def bug_flags(wh: Warehouse) -> DataFrame:
    """Per current bug: open by status, fixed, assigned, age and time to resolution in days."""
    f = labeled(wh, ["resolution", "status"]).where(current())
    age = F.datediff(key_to_date("date_updated_id"), key_to_date("date_submitted_id"))
    is_fixed = is_fixed_exactly()
    return f.select(
        "bug_id",
        F.lit(1).cast("int").alias("issue_count"),
        F.col("status_key").isin("new", "open").alias("is_open"),
        is_fixed.alias("is_fixed"),
        assigned().alias("is_assigned"),
        age.cast("int").alias("age_days"),
        F.when(is_fixed, age).cast("int").alias("days_to_resolution"),
    )


def kpi_summary(wh: Warehouse) -> DataFrame:
    """The six dashboard KPIs over the modelling flags of current bugs."""
    flags = bug_flags(wh)
    agg = flags.agg(
        F.count(F.lit(1)).alias("total_bugs"),
        count_where(F.col("is_fixed")).alias("fixed_bugs"),
        count_where(F.col("is_open")).alias("open_bugs"),
        F.avg("days_to_resolution").alias("mean_resolution_days"),
        count_where(F.col("is_assigned")).alias("assigned"),
    )
    return agg.select(
        *_longs("total_bugs", "fixed_bugs", "open_bugs"),
        (safe_divide("fixed_bugs", "total_bugs") * 100).alias("fix_rate_pct"),
        F.col("mean_resolution_days").cast("double"),
        (safe_divide("assigned", "total_bugs") * 100).alias("assigned_rate_pct"),
    )



def reopened_after_fix_by_version(wh: Warehouse) -> DataFrame:
    """Per product version: current bugs, and those reopened after having been fixed.

    A bug counts when some history row marks it reopened after an earlier
    row marked it fixed. The flag comes from windows over the bug's own rows
    (one per snapshot day); the version is that of the bug's current row.
    """
    f = labeled(wh, ["resolution"])
    earlier = Window.partitionBy("bug_id").orderBy("valid_from_id").rowsBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("_fixed_before", F.max(is_fixed().cast("int")).over(earlier) == 1)
    f = f.withColumn("_reopened_after_fix", F.max(is_reopened() & F.coalesce(F.col("_fixed_before"), F.lit(False))).over(Window.partitionBy("bug_id")))
    per = f.where(current()).groupBy(F.col("product_version_id").alias("version_id")).agg(
        F.count(F.lit(1)).alias("bugs_current"), count_where(F.col("_reopened_after_fix")).alias("bugs_reopened_after_fix")
    )
    return per.join(_member_names(wh, "version", "version"), "version_id").select(
        "version_id", "version_name", *_longs("bugs_current", "bugs_reopened_after_fix"),
        safe_divide("bugs_reopened_after_fix", "bugs_current").alias("reopen_rate"),
    )
