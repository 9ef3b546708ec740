"""Measures of the tracker model, evaluated over the history fact.

A measure is an aggregate ``Column`` over fact rows carrying the match keys of
the roles it tests. Current rows are one per bug, so a count of current rows
that satisfy a predicate equals the distinct count of their bugs and is
written as ``count_if``. Measures that span all history use a distinct count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import CLOSED, FACT_ROLES, FIXED, NO_DATA_TEXT, RESOLVED, UNKNOWN, UNKNOWN_KEY
from snapstar.functions.columns import (
    count_where,
    distinct_where,
    key_to_date,
    one_decimal_text,
    raw_day_difference,
    resolution_days,
    safe_divide,
)
from snapstar.operators.history import SMALL_DIMENSION
from snapstar.plans.warehouse import Warehouse


def labeled(wh: Warehouse, roles: Iterable[str], fact: DataFrame | None = None, small: int = SMALL_DIMENSION) -> DataFrame:
    """Fact rows with ``<role>_name`` and ``<role>_key`` for each named role.

    Only the roles a report needs are joined. Dimensions of at most ``small`` members are
    broadcast. For a larger one the rows are shuffled by key; those of the unknown
    member need no lookup, so they are spread over all tasks instead of meeting in one.
    """
    out = wh.fact if fact is None else fact
    # Broadcasts first, so that the rows are narrow when they are shuffled.
    for role in sorted(roles, key=lambda r: wh.member_counts.get(FACT_ROLES[r][0], 0) > small):
        family = FACT_ROLES[role][0]
        lookup, key = wh.lookup(family, role), F.col(f"{role}_id")
        if wh.member_counts.get(family, 0) <= small:
            out = out.join(F.broadcast(lookup), f"{role}_id", "left")
            continue
        out = out.withColumn("_spread", F.when(key == 0, F.col("bug_id")).otherwise(0))
        out = out.join(lookup.where(key != 0).withColumn("_spread", F.lit(0).cast("long")), [f"{role}_id", "_spread"], "left").drop("_spread")
        unknown = {f"{role}_name": UNKNOWN, f"{role}_key": UNKNOWN_KEY}
        out = out.withColumns({c: F.when(key == 0, F.lit(value)).otherwise(F.col(c)) for c, value in unknown.items()})
    return out


# Predicates over labelled fact rows.
def current() -> Column:
    return F.col("is_current")


def assigned() -> Column:
    return F.col("assignee_id") != 0


def resolution_in(values: Iterable[str]) -> Column:
    return F.col("resolution_key").isin(list(values))


def is_resolved() -> Column:
    return resolution_in(RESOLVED)


def is_fixed() -> Column:
    return resolution_in(FIXED)


def is_closed() -> Column:
    return resolution_in(CLOSED)


def is_always() -> Column:
    return F.col("reproducibility_key") == "always"


def days() -> Column:
    """Resolution days of a row (see ``resolution_days``)."""
    return resolution_days("date_submitted_id", "date_updated_id")


def headline_measures() -> dict[str, Column]:
    """The live measures that count bugs, by output name."""
    return {
        "bugs_current": count_where(current()),
        "bugs_assigned": count_where(current() & assigned()),
        "bugs_open": count_where(current() & ~is_resolved()),
        "bugs_resolved": count_where(current() & is_resolved()),
        "bugs_fixed": count_where(current() & is_fixed()),
        "bugs_resolved_assigned": count_where(current() & is_resolved() & assigned()),
    }


def current_bug_counts(wh: Warehouse) -> DataFrame:
    """The live headline measures over the whole fact, as one row."""
    m = headline_measures()
    f = labeled(wh, ["resolution", "reproducibility"])
    agg = f.agg(
        m["bugs_current"].alias("bugs_current"),
        m["bugs_assigned"].alias("bugs_assigned"),
        m["bugs_open"].alias("bugs_open"),
        m["bugs_resolved"].alias("bugs_resolved"),
        F.count(F.lit(1)).alias("history_rows"),
        m["bugs_fixed"].alias("bugs_fixed"),
        m["bugs_resolved_assigned"].alias("bugs_resolved_assigned"),
        distinct_where("bug_id", is_always()).alias("always_reproducible"),
    )
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in ("bugs_current", "bugs_assigned", "bugs_open", "bugs_resolved", "history_rows", "bugs_fixed", "bugs_resolved_assigned")],
        safe_divide("bugs_resolved", "bugs_current").alias("correction_rate"),
        F.col("always_reproducible").cast("long").alias("always_reproducible"),
        safe_divide("always_reproducible", "bugs_current").alias("always_ratio"),
    )


def resolution_day_means(wh: Warehouse) -> DataFrame:
    """Guarded live mean of resolution days and the older raw mean, with the rows each uses."""
    f = labeled(wh, ["resolution"])
    fixed_days = F.when(current() & is_fixed(), days())
    raw = F.when(current() & is_closed(), raw_day_difference("date_submitted_id", "date_updated_id"))
    return f.agg(
        F.avg(fixed_days).alias("avg_resolution_days"),
        F.count(fixed_days).cast("long").alias("fixed_rows_used"),
        F.avg(raw).alias("avg_resolution_days_raw"),
        F.count(raw).cast("long").alias("closed_rows_used"),
    )


def _developer_summary(candidates: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pick the winner per group from (group, user_name, n, d) candidates and format it.

    Highest ``n``, then lowest ``d``, then greatest name; ``max`` of a struct
    compares those fields in order, so one aggregation finds the winner.
    """
    best = F.max(F.struct(F.col("n"), F.negative(F.col("d")).alias("neg_d"), F.col("user_name"), F.col("d")))
    picked = candidates.groupBy(*group_cols).agg(best.alias("w")) if group_cols else candidates.agg(best.alias("w"))
    return picked


def _format_summary(df: DataFrame) -> DataFrame:
    w = F.col("w")
    summary = F.when(
        w.isNotNull(),
        F.concat(w["user_name"], F.lit(" : "), w["n"].cast("string"), F.lit(" bugs ("), one_decimal_text(w["d"]), F.lit(" d/bug)")),
    ).otherwise(F.lit(NO_DATA_TEXT))
    return df.withColumn("summary", summary).withColumn("user_name", w["user_name"]).withColumn(
        "bugs", w["n"].cast("long")
    ).withColumn("mean_days", w["d"].cast("double"))


def developer_candidates(wh: Warehouse, f: DataFrame, group_cols: list[str]) -> DataFrame:
    """Assignees (key 0 excluded) with current resolved bugs and a defined fix time.

    Names join after the aggregation, so one row per developer is looked up.
    """
    per_dev = f.where(assigned()).groupBy(*group_cols, "assignee_id").agg(
        count_where(current() & is_resolved()).alias("n"),
        F.avg(F.when(current() & is_fixed(), days())).alias("d"),
    )
    names = wh.lookup("user", "assignee", with_key=False).withColumnRenamed("assignee_name", "user_name")
    return per_dev.where((F.col("n") > 0) & F.col("d").isNotNull()).join(names, "assignee_id")


def top_developer(wh: Warehouse) -> DataFrame:
    """Developer with the most current resolved bugs and their mean fix time, as one line."""
    picked = _developer_summary(developer_candidates(wh, labeled(wh, ["resolution"]), []), [])
    return _format_summary(picked).select("summary", "user_name", "bugs", "mean_days")


def submission_year(key: str | Column = "date_submitted_id") -> Column:
    """Year of a submission day key; the unknown day counts as 1900."""
    return F.coalesce(F.year(key_to_date(key)), F.lit(1900)).cast("int")


def submission_month(key: str | Column = "date_submitted_id") -> Column:
    """Month of a submission day key; the unknown day counts as January."""
    return F.coalesce(F.month(key_to_date(key)), F.lit(1)).cast("int")


def top_developer_by_year(wh: Warehouse) -> DataFrame:
    """Top developer line for each submission year that has a current bug."""
    f = labeled(wh, ["resolution"]).withColumn("year", submission_year())
    years = f.where(current()).select("year").distinct()
    picked = _developer_summary(developer_candidates(wh, f, ["year"]), ["year"])
    return _format_summary(years.join(picked, "year", "left")).select("year", "summary", "user_name", "bugs", "mean_days")


def _joined_winners(counts: DataFrame, name_col: str, count_col: str, sep: str) -> DataFrame:
    """Names with the highest count, ascending and joined, and that count; one row.

    ``counts`` has one row per group. Only the groups with the highest count are gathered.
    """
    highest = counts.agg(F.max(count_col).alias("best"))
    winners = counts.join(F.broadcast(highest), F.col(count_col) == F.col("best"))
    return winners.agg(
        F.array_join(F.array_sort(F.collect_list(name_col)), sep).alias("winners"),
        F.coalesce(F.max("best"), F.lit(0)).cast("long").alias("best"),
    )


def top_os(wh: Warehouse) -> DataFrame:
    """OS name with the most history rows, tied names joined without a separator."""
    os = wh.os_lookup()
    rows = wh.fact.join(os.select("os_id", "os_name_key"), "os_id").where(
        (F.col("os_name_key") != "unknown") & (F.col("os_name_key") != "")
    )
    counts = rows.groupBy("os_name_key").agg(F.count(F.lit(1)).alias("rows"))
    shown = os.groupBy("os_name_key").agg(F.min("os_name").alias("os_name"))
    out = _joined_winners(counts.join(shown, "os_name_key"), "os_name", "rows", "")
    return out.select(F.col("winners").alias("top_os"), F.col("best").alias("rows"))


def top_category(wh: Warehouse) -> DataFrame:
    """Category with the most current bugs, tied names joined with ', '."""
    counts = wh.fact.where(current()).groupBy("category_id").agg(F.count(F.lit(1)).alias("bugs"))
    named = counts.join(wh.lookup("category", "category", with_key=False), "category_id")
    out = _joined_winners(named, "category_name", "bugs", ", ")
    return out.select(F.col("winners").alias("top_category"), F.col("best").alias("bugs"))


def legacy_measures(wh: Warehouse) -> DataFrame:
    """Headline measures of the older model, over the closed set."""
    f = labeled(wh, ["resolution"])
    agg = f.agg(
        F.count_distinct("bug_id").alias("bugs_ever"),
        count_where(current() & ~is_closed()).alias("bugs_not_closed"),
        count_where(current() & is_closed()).alias("bugs_closed"),
        distinct_where("bug_id", is_closed()).alias("resolved_ever"),
    )
    return agg.select(
        F.col("bugs_ever").cast("long"),
        F.col("bugs_not_closed").cast("long"),
        F.col("bugs_closed").cast("long"),
        safe_divide("bugs_not_closed", "bugs_closed").alias("open_closed_ratio"),
        F.col("resolved_ever").cast("long"),
    )


def note_measures(wh: Warehouse) -> DataFrame:
    """Measures of the analysis notes: ever fixed, current unfixed, current reopened."""
    f = labeled(wh, ["resolution"])
    is_fixed_exactly = F.col("resolution_key") == "fixed"
    return f.agg(
        distinct_where("bug_id", is_fixed_exactly).cast("long").alias("bugs_ever_fixed"),
        (count_where(current()) - count_where(current() & is_fixed_exactly)).cast("long").alias("bugs_unfixed"),
        count_where(current() & (F.col("resolution_key") == "reopened")).cast("long").alias("bugs_reopened"),
    )


def always_reproducible_share(wh: Warehouse) -> DataFrame:
    """Bugs ever marked 'always' against current bugs."""
    f = labeled(wh, ["reproducibility"])
    agg = f.agg(distinct_where("bug_id", is_always()).alias("a"), count_where(current()).alias("c"))
    return agg.select(
        F.col("a").cast("long").alias("always_reproducible"),
        F.col("c").cast("long").alias("bugs_current"),
        safe_divide("a", "c").alias("always_ratio"),
    )


def open_today(wh: Warehouse) -> DataFrame:
    """Open and current bugs in the latest warehouse state."""
    f = labeled(wh, ["resolution"])
    agg = f.agg(
        F.max("valid_from_id").alias("last"),
        count_where(current() & ~is_resolved()).alias("o"),
        count_where(current()).alias("c"),
    )
    return agg.select(
        key_to_date("last").alias("as_of"),
        F.col("o").cast("long").alias("bugs_open"),
        F.col("c").cast("long").alias("bugs_current"),
        safe_divide("o", "c").alias("open_share"),
    )


def measures_for_slice(
    wh: Warehouse,
    year: int | None = 2025,
    projects: Iterable[str] | None = ("Core", "Plugins"),
    excluded_severities: Iterable[str] | None = ("feature",),
) -> DataFrame:
    """Headline measures over fact rows passing a report slice; filters compare by match key."""
    f = labeled(wh, ["resolution", "project", "severity"])
    if year is not None:
        f = f.where(submission_year() == year)
    if projects is not None:
        f = f.where(F.col("project_key").isin([p.lower().rstrip(" ") for p in projects]))
    if excluded_severities is not None:
        f = f.where(~F.col("severity_key").isin([s.lower().rstrip(" ") for s in excluded_severities]))
    m = headline_measures()
    agg = f.agg(
        *[m[k].cast("long").alias(k) for k in ("bugs_current", "bugs_assigned", "bugs_open", "bugs_resolved", "bugs_fixed")],
        F.avg(F.when(current() & is_fixed(), days())).alias("avg_resolution_days"),
    )
    return agg.select(
        "bugs_current", "bugs_assigned", "bugs_open", "bugs_resolved", "bugs_fixed",
        safe_divide("bugs_resolved", "bugs_current").alias("correction_rate"),
        "avg_resolution_days",
    )


def rank_by(col: str, *partition: str) -> Column:
    """1 + number of rows within the partition with a strictly larger value.

    For ranks inside small partitions (severities of one category); ranks over
    a whole report use ``with_rank``.
    """
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(col).desc())).cast("int")


def with_rank(df: DataFrame, col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly larger ``col``.

    No window runs over all rows: the rows are first counted per distinct
    value, and the ranks come from a running sum over those values. Counts of
    groups that add up to N take at most sqrt(2N) distinct values, so the
    value table stays small enough to broadcast back.
    """
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(col, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(F.broadcast(ranks), col)


def with_share(df: DataFrame, col: str, share_col: str = "share") -> DataFrame:
    """Add ``share_col`` = ``col`` / its total over all rows (0 when the total is 0)."""
    total = df.agg(F.coalesce(F.sum(col), F.lit(0)).alias("_total"))  # one row
    return df.crossJoin(total).withColumn(share_col, safe_divide(F.col(col), F.col("_total"))).drop("_total")
