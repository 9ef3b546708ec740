"""Data-quality and profiling reports, and the dimension tables as outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import DATE_COLUMNS, NAME_DIMENSIONS, TEXT_COLUMNS, UNKNOWN_KEY
from snapstar.functions.columns import count_where, match_key, safe_divide
from snapstar.operators.validation import missing_key_report
from snapstar.plans.warehouse import DIMENSION_COLUMNS, Warehouse


def dim_single_source(wh: Warehouse) -> DataFrame:
    """Project, priority, severity, reproducibility and category members with their keys."""
    return wh.single_source_dimensions()


def dim_user(wh: Warehouse) -> DataFrame:
    return wh.dimension("user")


def dim_version(wh: Warehouse) -> DataFrame:
    return wh.dimension("version")


def dim_status(wh: Warehouse) -> DataFrame:
    return wh.dimension("status")


def dim_os(wh: Warehouse) -> DataFrame:
    return wh.dim_os()


def dim_calendar(wh: Warehouse) -> DataFrame:
    return wh.calendar


def dimension_spelling_variants(wh: Warehouse) -> DataFrame:
    """Names merged into one member because they differ only in case or trailing spaces.

    Counts (row, source column) pairs per exact spelling, for members with two
    or more spellings, and marks the spelling the dimension displays.
    """
    pairs = [
        F.struct(F.lit(family).alias("dimension"), F.col(c).alias("spelling"))
        for family, columns in NAME_DIMENSIONS.items()
        for c in columns
    ]
    spelled = (
        wh.kept.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.dimension", "p.spelling")
        .withColumn("match_key", match_key("spelling"))
        .where(F.col("match_key") != UNKNOWN_KEY)
        .groupBy("dimension", "match_key", "spelling")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    members = wh.name_members.select("dimension", "match_key", "member_id", F.col("name").alias("_shown"))
    joined = spelled.join(members, ["dimension", "match_key"])
    per_member = Window.partitionBy("dimension", "member_id")
    return (
        joined.withColumn("_n", F.count(F.lit(1)).over(per_member))
        .where(F.col("_n") >= 2)
        .select(
            "dimension",
            F.col("member_id").cast("long"),
            "spelling",
            F.col("occurrences").cast("long"),
            (F.col("spelling") == F.col("_shown")).alias("is_display"),
        )
    )


UNKNOWN_SHARE_ROLES = (
    "date_submitted",
    "date_updated",
    "project",
    "reporter",
    "assignee",
    "priority",
    "severity",
    "reproducibility",
    "product_version",
    "fixed_version",
    "category",
    "os",
    "view_status",
    "status",
    "resolution",
)


def unknown_key_shares(wh: Warehouse) -> DataFrame:
    """Per fact role: rows and current rows pointing at the unknown member (key 0)."""
    f = wh.fact
    aggs = []
    for r in UNKNOWN_SHARE_ROLES:
        is_unknown = F.col(f"{r}_id") == 0
        aggs += [count_where(is_unknown).alias(f"{r}__all"), count_where(is_unknown & F.col("is_current")).alias(f"{r}__cur")]
    wide = f.agg(count_where(F.col("is_current")).alias("_current"), *aggs)
    stacked = wide.select(
        "_current",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}__all").alias("a"), F.col(f"{r}__cur").alias("c")) for r in UNKNOWN_SHARE_ROLES])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.role").alias("role"),
        F.col("s.a").cast("long").alias("unknown_rows"),
        F.col("s.c").cast("long").alias("unknown_current"),
        safe_divide(F.col("s.c"), F.col("_current")).alias("current_share"),
    )


def _top_value(staged: DataFrame, col: str) -> DataFrame:
    """Per snapshot day, the commonest value of a column (ties: smallest) and its row count."""
    counts = staged.groupBy("snapshot_date", col).agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("snapshot_date").orderBy(F.col("_n").desc(), F.col(col).asc())
    return (
        counts.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("snapshot_date", F.col(col).alias(f"top_{col}"), F.col("_n").alias(f"_top_{col}_n"))
    )


def snapshot_profile(wh: Warehouse) -> DataFrame:
    """Profile of each weekly export: size, reporters, shares, commonest labels, dates, missing cells."""
    s = wh.staged
    missing = sum((match_key(c) == UNKNOWN_KEY).cast("int") for c in TEXT_COLUMNS) + sum(
        F.col(c).isNull().cast("int") for c in DATE_COLUMNS
    )
    reporter_key = match_key("reporter")
    per = s.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(reporter_key != UNKNOWN_KEY, reporter_key)).alias("distinct_reporters"),
        count_where(match_key("assignee") != UNKNOWN_KEY).alias("_assigned"),
        count_where(F.col("view_status") == "public").alias("_public"),
        F.min("date_submitted").alias("first_submitted"),
        F.max("date_submitted").alias("last_submitted"),
        F.sum(missing).alias("missing_cells"),
    )
    out = per
    for column in ("priority", "severity"):
        # Lines of files without a day in their name have a null day, which counts as a day of its own.
        top = _top_value(s, column).withColumnRenamed("snapshot_date", "top_day")
        out = out.join(top, F.col("snapshot_date").eqNullSafe(F.col("top_day")), "left").drop("top_day")
    return out.select(
        "snapshot_date",
        F.col("rows").cast("long"),
        F.col("distinct_reporters").cast("long"),
        safe_divide("_assigned", "rows").alias("assigned_share"),
        safe_divide("_public", "rows").alias("public_share"),
        "top_priority",
        safe_divide("_top_priority_n", "rows").alias("top_priority_share"),
        "top_severity",
        safe_divide("_top_severity_n", "rows").alias("top_severity_share"),
        "first_submitted",
        "last_submitted",
        F.col("missing_cells").cast("long"),
    )


def fact_key_dimensions(dims: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str]]:
    """The 17 fact key roles with the dimension table and key column each must exist in.

    ``dims`` maps a dimension family (``calendar``, ``project``, ``user``, ...,
    ``os``) to its table.
    """
    cal = (dims["calendar"], "date_id")
    out = {
        "valid_from_id": cal,
        "valid_to_id": cal,
        "date_submitted_id": cal,
        "date_updated_id": cal,
        "os_id": (dims["os"], "os_id"),
    }
    roles = {
        "project_id": "project",
        "reporter_id": "user",
        "assignee_id": "user",
        "priority_id": "priority",
        "severity_id": "severity",
        "reproducibility_id": "reproducibility",
        "product_version_id": "version",
        "fixed_version_id": "version",
        "category_id": "category",
        "view_status_id": "status",
        "status_id": "status",
        "resolution_id": "status",
    }
    for col, family in roles.items():
        out[col] = (dims[family], DIMENSION_COLUMNS[family][0])
    return out


def fact_foreign_key_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orphaned keys of every fact role, with the number of fact rows carrying each."""
    return missing_key_report(fact, fact_key_dimensions(dims))


def warehouse_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    """The ten dimension tables of a warehouse, by family."""
    dims = {family: wh.dimension(family) for family in DIMENSION_COLUMNS}
    dims["os"] = wh.dim_os()
    dims["calendar"] = wh.calendar
    return dims
