"""Dimension maintenance: members, stable surrogate keys and key lookup.

Members of a dimension are distinct match keys (lower case, trailing spaces
removed) of its source columns, ``unknown`` excepted; the unknown member is
key 0. A new member's key follows the largest key already given, in order of
(first snapshot day it appears on, match key); its displayed name is the
smallest spelling on that first day and never changes afterwards.

All name-keyed dimensions are found in one pass: every row emits one
(dimension, value) pair per role column. The first day of each spelling comes
first: Spark finds it in hash tables, which are as small as the dimensions, while
it would sort all rows to find the least of structs. Of the few spellings left,
``min(struct(day, spelling))`` is exactly (first day, smallest spelling that day).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.config import NAME_DIMENSIONS, OS_PARTS, UNKNOWN, UNKNOWN_KEY
from snapstar.functions.columns import date_key, match_key
from snapstar.functions.sequence import sequence_keys


def name_member_candidates(rows: DataFrame, families: dict[str, tuple[str, ...]] = NAME_DIMENSIONS) -> DataFrame:
    """(dimension, match_key, first_date, name) of every name-keyed member in ``rows``."""
    pairs = [
        F.struct(F.lit(family).alias("dimension"), F.col(c).alias("value"))
        for family, columns in families.items()
        for c in columns
    ]
    exploded = rows.select("snapshot_date", F.explode(F.array(*pairs)).alias("p")).select(
        "snapshot_date", "p.dimension", "p.value"
    )
    return (
        exploded.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.min("snapshot_date").alias("snapshot_date"))
        .withColumn("match_key", match_key("value"))
        .where(F.col("match_key") != UNKNOWN_KEY)
        .groupBy("dimension", "match_key")
        .agg(F.min(F.struct("snapshot_date", "value")).alias("first"))
        .select(
            "dimension",
            "match_key",
            F.col("first.snapshot_date").alias("first_date"),
            F.col("first.value").alias("name"),
        )
    )


def os_member_candidates(rows: DataFrame) -> DataFrame:
    """Distinct OS triples by match key, with first day and per-part smallest spelling."""
    keyed = rows.groupBy(*OS_PARTS).agg(F.min("snapshot_date").alias("snapshot_date")).select(
        "snapshot_date",
        *OS_PARTS,
        *[match_key(c).alias(f"{c}_key") for c in OS_PARTS],
    ).where(~((F.col("os_platform_key") == UNKNOWN_KEY) & (F.col("os_name_key") == UNKNOWN_KEY) & (F.col("os_version_key") == UNKNOWN_KEY)))
    keys = [f"{c}_key" for c in OS_PARTS]
    agg = keyed.groupBy(*keys).agg(*[F.min(F.struct("snapshot_date", c)).alias(f"_first_{c}") for c in OS_PARTS])
    return agg.select(
        *keys,
        F.col("_first_os_platform.snapshot_date").alias("first_date"),
        *[F.col(f"_first_{c}.{c}").alias(c) for c in OS_PARTS],
    )


def new_name_members(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Candidates whose (dimension, match key) has no key yet, numbered after the existing ones."""
    if existing is None:
        return sequence_keys(candidates, "member_id", ["first_date", "match_key"], group_col="dimension")
    fresh = candidates.join(existing.select("dimension", "match_key"), ["dimension", "match_key"], "left_anti")
    base = existing.groupBy("dimension").agg(F.max("member_id").alias("base"))
    return sequence_keys(fresh, "member_id", ["first_date", "match_key"], group_col="dimension", start_after=base)


def new_os_members(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """OS triples with no key yet, numbered after the existing ones."""
    order = ["first_date", "os_platform_key", "os_name_key", "os_version_key"]
    if existing is None:
        return sequence_keys(candidates, "os_id", order)
    keys = ["os_platform_key", "os_name_key", "os_version_key"]
    fresh = candidates.join(existing.select(*keys), keys, "left_anti")
    base = existing.agg(F.max("os_id")).first()[0] or 0
    return sequence_keys(fresh, "os_id", order, start_after=int(base))


def calendar_days(rows: DataFrame) -> DataFrame:
    """Distinct observed days: submitted and updated dates, each snapshot day and the day before it."""
    days = F.array(
        F.to_date("date_submitted"),
        F.to_date("date_updated"),
        F.col("snapshot_date"),
        F.date_sub("snapshot_date", 1),
    )
    return rows.select(F.explode(days).alias("date")).where(F.col("date").isNotNull()).distinct()


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar members for a set of days, keyed ``yyyyMMdd``."""
    return days.select(
        date_key("date").alias("date_id"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
    )


def unknown_calendar_row(spark) -> DataFrame:
    """Key 0 of the calendar: 1900-01-01."""
    return spark.createDataFrame(
        [(0, datetime.date(1900, 1, 1), 1, 1, 1900)],
        "date_id int, date date, day int, month int, year int",
    )


def name_dimension(members: DataFrame, family: str, id_col: str, name_col: str) -> DataFrame:
    """One dimension table (key 0 first) from the shared member table."""
    unknown = members.sparkSession.range(1).select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias(name_col))
    return unknown.unionByName(
        members.where(F.col("dimension") == family).select(
            F.col("member_id").alias(id_col), F.col("name").alias(name_col)
        )
    )


def os_dimension(os_members: DataFrame) -> DataFrame:
    """The OS dimension with its unknown triple as key 0."""
    unknown = os_members.sparkSession.range(1).select(F.col("id").alias("os_id"), *[F.lit(UNKNOWN).alias(c) for c in OS_PARTS])
    return unknown.unionByName(os_members.select("os_id", *OS_PARTS))
