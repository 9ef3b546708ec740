"""The report pages, their perspectives and the model's two unnamed measures.

The dashboard answers fourteen questions on five pages. ``dashboard_pages``
returns every visual's values as one long table (page, report, visual,
label, measure, value), so a reporting tool can draw all pages from one
result; ``year`` applies the pages' submission-year filter. The reports of
each visual are the same functions the rest of the library offers.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.functions.columns import distinct_where, safe_divide
from snapstar.plans import measures as m
from snapstar.plans import reports as r
from snapstar.plans.warehouse import Warehouse

# Page titles, in the order the dashboard shows them.
PAGES = (
    "General activity",
    "Version quality",
    "Developer performance",
    "Functional analysis",
    "Environment & reproducibility",
)

LONG_SCHEMA = ("page", "report", "visual", "label", "measure", "value")


def _long(df: DataFrame, page: str, report: str, visual: str, label: F.Column, measures: list[str]) -> DataFrame:
    """Unpivot a report into (page, report, visual, label, measure, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return df.select(label.cast("string").alias("label"), F.explode(pairs).alias("p")).select(
        F.lit(page).alias("page"),
        F.lit(report).alias("report"),
        F.lit(visual).alias("visual"),
        "label",
        F.col("p.measure").alias("measure"),
        F.col("p.value").alias("value"),
    )


def for_year(wh: Warehouse, year: int | None) -> Warehouse:
    """The warehouse with its fact restricted to bugs submitted in ``year`` (1900 for unknown days)."""
    if year is None:
        return wh
    return replace(wh, fact=wh.fact.where(m.submission_year() == year))


def dashboard_pages(wh: Warehouse, year: int | None = None) -> DataFrame:
    """Every visual of the five pages as long rows."""
    w = for_year(wh, year)
    month = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    total = F.lit("all")
    parts = [
        _long(r.created_over_time(w), PAGES[0], "created_over_time", "line", month, ["bugs_created", "bugs_created_to_date"]),
        _long(m.open_today(w), PAGES[0], "open_today", "card", total, ["bugs_open", "bugs_current", "open_share"]),
        _long(r.bugs_by_version(w), PAGES[1], "bugs_by_version", "bar", F.col("version_name"), ["bugs_created", "rank"]),
        _long(r.fixed_by_version(w), PAGES[1], "fixed_by_version", "bar", F.col("version_name"), ["bugs_fixed", "fixed_in_version"]),
        _long(r.correction_rate_by_version(w), PAGES[1], "correction_rate_by_version", "bar", F.col("version_name"), ["correction_rate"]),
        _long(r.assigned_by_developer(w), PAGES[2], "assigned_by_developer", "bar", F.col("user_name"), ["bugs_assigned", "bugs_open"]),
        _long(r.resolved_by_developer(w), PAGES[2], "resolved_by_developer", "bar", F.col("user_name"), ["bugs_resolved", "rank"]),
        _long(r.resolution_time_by_developer(w), PAGES[2], "resolution_time_by_developer", "bar", F.col("user_name"), ["avg_resolution_days"]),
        _long(m.top_developer(w), PAGES[2], "top_developer", "card", F.col("summary"), ["bugs", "mean_days"]),
        _long(r.bugs_by_category(w), PAGES[3], "bugs_by_category", "bar", F.col("category_name"), ["bugs_created", "share"]),
        _long(r.open_vs_fixed_by_category(w), PAGES[3], "open_vs_fixed_by_category", "bar", F.col("category_name"), ["bugs_open", "bugs_fixed", "open_fixed_ratio"]),
        _long(r.severity_by_category(w), PAGES[3], "severity_by_category", "matrix",
              F.concat_ws(" / ", "category_name", "severity_name"), ["bugs", "share", "rank"]),
        _long(r.bugs_by_os(w), PAGES[4], "bugs_by_os", "bar", F.col("os_name"), ["bugs", "rank"]),
        _long(r.bugs_by_os_family(w), PAGES[4], "bugs_by_os_family", "pie", F.col("family"), ["bugs", "share"]),
        _long(m.always_reproducible_share(w), PAGES[4], "always_reproducible_share", "card", total, ["always_reproducible", "bugs_current", "always_ratio"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unnamed_model_measures(wh: Warehouse) -> DataFrame:
    """The resolution rate and the placeholder measure that the model names without a formula.

    ``resolution_rate`` reads the name literally: bugs that reached a
    resolved state in any export, over all bugs ever exported. The placeholder
    (``measure_1``) has no definition and stays null, as an empty measure does.
    """
    f = m.labeled(wh, ["resolution"])
    agg = f.agg(distinct_where("bug_id", m.is_resolved()).alias("r"), F.count_distinct("bug_id").alias("n"))
    return agg.select(
        F.col("r").cast("long").alias("bugs_ever_resolved"),
        F.col("n").cast("long").alias("bugs_ever"),
        safe_divide("r", "n").alias("resolution_rate"),
        F.lit(None).cast("double").alias("measure_1"),
    )


# Tables and measures each page's perspective offers its users.
PERSPECTIVES = {
    "General activity": (("fact_bug", "dim_calendar"), ("bugs_current", "bugs_open", "history_rows")),
    "Version quality": (("fact_bug", "dim_version", "dim_status"), ("bugs_resolved", "bugs_fixed", "correction_rate")),
    "Developer performance": (("fact_bug", "dim_user", "dim_status"), ("bugs_assigned", "bugs_resolved_assigned")),
    "Functional analysis": (("fact_bug", "dim_single_source", "dim_status"), ("bugs_open", "bugs_fixed")),
    "Environment & reproducibility": (("fact_bug", "dim_os", "dim_single_source"), ("always_reproducible", "always_ratio")),
}


def report_perspectives(wh: Warehouse) -> DataFrame:
    """Per perspective: its tables with their row counts and its measures with their values."""
    sizes = {
        "fact_bug": wh.fact,
        "dim_calendar": wh.calendar,
        "dim_version": wh.dimension("version"),
        "dim_status": wh.dimension("status"),
        "dim_user": wh.dimension("user"),
        "dim_single_source": wh.single_source_dimensions(),
        "dim_os": wh.dim_os(),
    }
    counted = None
    for name, df in sizes.items():
        part = df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit(name).alias("object_name"), "value")
        counted = part if counted is None else counted.unionByName(part)
    headline = m.current_bug_counts(wh)
    measure_names = sorted({x for _, ms in PERSPECTIVES.values() for x in ms})
    values = headline.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("object_name"), F.col(c).cast("double").alias("value")) for c in measure_names])).alias("v")
    ).select("v.*")
    spark = wh.spark
    layout = spark.createDataFrame(
        [(p, "table", t) for p, (ts, _) in PERSPECTIVES.items() for t in ts]
        + [(p, "measure", x) for p, (_, ms) in PERSPECTIVES.items() for x in ms],
        "perspective string, object_kind string, object_name string",
    )
    return layout.join(F.broadcast(counted.unionByName(values)), "object_name").select(
        "perspective", "object_kind", "object_name", "value"
    )
