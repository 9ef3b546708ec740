"""Key and length rules that decide which staged rows may enter the warehouse.

A (bug, snapshot day) group is quarantined when it holds more than one
cleaned row (conflicting lines for one key) or when any of its rows carries a
text longer than the warehouse stores. Kept rows are all other rows; every
load and the history are built from them only.

``checked_rows`` marks the rows of quarantined groups where the bug's rows already
are, so that keeping the others is a filter, and only the few marked rows are
grouped again to tell which rules they break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import FACT_COLUMNS, MAX_LENGTHS, STAGED_COLUMNS

GROUP_KEY = ("bug_id", "snapshot_date")


def checked_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with ``quarantined`` and, for the kept ones, ``next_day``.

    ``next_day`` is the day of the bug's next kept row. Rows from
    ``stage_snapshot_rows`` are neither moved nor sorted again.
    """
    next_kept = "lead(if(quarantined, null, snapshot_date)) ignore nulls over (partition by bug_id order by snapshot_date)"
    return marked_rows(staged).withColumn("next_day", F.expr(next_kept))


def marked_rows(staged: DataFrame, key: Sequence[str] = GROUP_KEY) -> DataFrame:
    """Staged rows with ``quarantined``. Rows that ``distinct_rows`` sorted by ``key`` stay so."""
    too_long = F.greatest(*(F.coalesce(F.length(c) > limit, F.lit(False)) for c, limit in MAX_LENGTHS.items()))
    conflict = F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1
    return staged.withColumn("quarantined", conflict | too_long)


def group_checks(staged: DataFrame) -> DataFrame:
    """Per (bug, day) group: number of rows and, per column, whether a value is too long."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.max(F.length(c) > limit).alias(f"_long_{c}") for c, limit in MAX_LENGTHS.items()]
    return staged.groupBy(*GROUP_KEY).agg(*aggs)


def validation_report(staged: DataFrame) -> DataFrame:
    """One row per (bug_id, snapshot_date, rule) broken.

    ``duplicate_key``: the group has more than one cleaned row. ``too_long``:
    some row exceeds a column limit; ``bad_columns`` names those columns in
    export order.
    """
    checks = group_checks(staged)
    bad = F.concat_ws(",", *[F.when(F.col(f"_long_{c}"), F.lit(c)) for c in MAX_LENGTHS])
    rules = F.array(
        F.when(F.col("n_rows") > 1, F.struct(F.lit("duplicate_key").alias("rule"), F.lit("").alias("bad_columns"))),
        F.when(bad != "", F.struct(F.lit("too_long").alias("rule"), bad.alias("bad_columns"))),
    )
    return (
        checks.select(*GROUP_KEY, "n_rows", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
        .select(
            "bug_id",
            "snapshot_date",
            F.col("r.rule").alias("rule"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col("r.bad_columns").alias("bad_columns"),
        )
    )


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """The staged rows of quarantined groups."""
    return checked.where("quarantined").select(*STAGED_COLUMNS)


def kept_rows(checked: DataFrame) -> DataFrame:
    """Dated rows outside every quarantined group."""
    return checked.where("snapshot_date is not null and not quarantined").drop("quarantined")


def undated_rows(staged: DataFrame) -> DataFrame:
    """Staged rows from files without a day in their name; they fit nowhere in the history."""
    return staged.where("snapshot_date is null").withColumn("rules", F.array(F.lit("no_snapshot_day")))


def rejected_rows(staged: DataFrame, report: DataFrame) -> DataFrame:
    """Dated staged rows of quarantined groups, with the rules each group broke."""
    rules = report.groupBy(*GROUP_KEY).agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    return staged.join(rules, list(GROUP_KEY), "inner")


def missing_key_report(fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphaned fact keys: per role, distinct non-null keys absent from the dimension.

    ``dimensions`` maps a fact key column to (dimension DataFrame, its key
    column). The fact is unpivoted once into (role, key) pairs, pre-aggregated,
    and anti-joined to the union of all dimension keys.
    """
    roles = list(dimensions)
    pairs = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(r[: -len("_id")]).alias("role"), F.col(r).cast("long").alias("key_value")) for r in roles])
        ).alias("p")
    ).select("p.*")
    counted = pairs.where(F.col("key_value").isNotNull()).groupBy("role", "key_value").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    known = None
    for r, (dim, key_col) in dimensions.items():
        part = dim.select(F.lit(r[: -len("_id")]).alias("role"), F.col(key_col).cast("long").alias("key_value"))
        known = part if known is None else known.unionByName(part)
    return counted.join(known.distinct(), ["role", "key_value"], "left_anti").select(
        "role", "key_value", F.col("fact_rows").cast("long").alias("fact_rows")
    )


FACT_KEY_COLUMNS = tuple(c for c in FACT_COLUMNS if c.endswith("_id"))
