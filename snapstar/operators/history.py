"""Type 2 history: key lookup, validity intervals and point-in-time views.

Every kept row (one per bug and snapshot day) becomes one history row. It is
valid from its snapshot day to the day before the same bug's next snapshot
day; the last row of a bug is current and open-ended, even when the bug is
missing from later exports. Unchanged rows still give new rows.

The interval comes from ``lead`` over a window partitioned by ``bug_id``; a
bug has at most one kept row per snapshot day, so no window partition grows
beyond the number of snapshot days.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import FACT_COLUMNS, FACT_ROLES, OS_PARTS, UNKNOWN_KEY
from snapstar.functions.columns import date_key, date_key_or_zero, key_to_date, match_key

#: Dimensions of at most so many members (about 20 MB) are sent to every task.
SMALL_DIMENSION = 200_000


def attach_keys(
    rows: DataFrame,
    name_members: DataFrame,
    os_members: DataFrame,
    small: int = SMALL_DIMENSION,
) -> DataFrame:
    """Resolve every role of the rows to its dimension key; a miss or 'unknown' gives 0.

    ``name_members`` holds (dimension, match_key, member_id); ``os_members``
    holds the three part keys and ``os_id``. Dimensions of at most ``small`` members are
    broadcast. For a larger one only the different names of each bug travel to the
    members; the rows themselves move once, to their bug, where the history needs them.
    """
    # One count per dimension: a short list.
    sizes = dict(name_members.groupBy("dimension").count().collect())
    out = rows
    for role, (family, column) in FACT_ROLES.items():
        if sizes.get(family, 0) <= small:
            lookup = name_members.where(F.col("dimension") == family).select(F.col("match_key").alias("_key"), F.col("member_id").alias("_member"))
            out = out.withColumn("_key", match_key(column)).join(F.broadcast(lookup), "_key", "left")
            out = out.withColumn(f"{role}_id", F.coalesce("_member", F.lit(0)).cast("long")).drop("_key", "_member")
    part_keys = [f"{c}_key" for c in OS_PARTS]
    os_lookup = os_members.select(*part_keys, F.col("os_id").alias("_os_member"))
    for c in OS_PARTS:
        out = out.withColumn(f"{c}_key", match_key(c))
    out = out.join(os_lookup, part_keys, "left")
    out = out.withColumn("os_id", F.coalesce(F.col("_os_member"), F.lit(0)).cast("long")).drop("_os_member", *part_keys)
    for family in sorted(name for name, size in sizes.items() if size > small):
        roles = {role: column for role, (of, column) in FACT_ROLES.items() if of == family}
        names = rows.select("bug_id", F.explode(F.array(*map(match_key, roles.values()))).alias("match_key"))
        names = names.where(F.col("match_key") != UNKNOWN_KEY).distinct()
        found = names.join(name_members.where(F.col("dimension") == family), "match_key")
        # At most a few names for each export that has the bug.
        by_bug = found.groupBy("bug_id").agg(F.map_from_entries(F.collect_list(F.struct("match_key", "member_id"))).alias("_members"))
        out = out.join(by_bug, "bug_id", "left")
        out = out.withColumns({f"{role}_id": F.coalesce(F.col("_members")[match_key(column)], F.lit(0)).cast("long") for role, column in roles.items()}).drop("_members")
    return out


def history_rows(keyed: DataFrame) -> DataFrame:
    """The history fact of keyed rows, with validity intervals and date keys."""
    by_bug = Window.partitionBy("bug_id").orderBy("snapshot_date")
    return fact_rows(keyed, F.lead("snapshot_date").over(by_bug))


def fact_rows(keyed: DataFrame, nxt: Column, *more: str) -> DataFrame:
    """Keyed rows as fact rows, each valid until the day before ``nxt``, the bug's next row.

    The columns ``more`` of the keyed rows stay with them.
    """
    valid_from_id = date_key("snapshot_date")
    return keyed.select(
        (valid_from_id.cast("long") * F.lit(10**10) + F.col("bug_id")).alias("bug_fact_key"),
        "bug_id",
        valid_from_id.alias("valid_from_id"),
        date_key(F.date_sub(nxt, 1)).alias("valid_to_id"),
        nxt.isNull().alias("is_current"),
        "summary",
        date_key_or_zero(F.to_date("date_submitted")).alias("date_submitted_id"),
        date_key_or_zero(F.to_date("date_updated")).alias("date_updated_id"),
        *[c for c in FACT_COLUMNS if c.endswith("_id") and c not in ("valid_from_id", "valid_to_id", "date_submitted_id", "date_updated_id")],
        *more,
    ).select(*FACT_COLUMNS, *more)


def moved_intervals(stored: DataFrame, loaded: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """What changes in the history when the rows of some days are replaced.

    ``stored`` is the fact with ``snapshot_date``, and ``loaded`` has the (bug_id,
    snapshot_date) of the rows that ``days`` hold from now on. The result has every row of
    those days, old or new, and every other row whose interval ends elsewhere now:
    ``was`` and ``now`` say whether the row exists before and after, ``was_current``
    whether it was current, ``next_day`` is the bug's next row, and ``known`` tells
    whether the bug had any row before.

    Only rows that end on or after the eve of the first day can change, so a load of
    newer days reads just the current rows.
    """
    eve = date_key(F.date_sub(F.lit(min(days)), 1))
    replaced = F.col("snapshot_date").isin(list(days))
    near = stored.where(F.col("valid_to_id").isNull() | (F.col("valid_to_id") >= eve))
    old = near.select("bug_id", "snapshot_date", "valid_to_id", "is_current", F.lit(True).alias("was"), (~replaced).alias("now"))
    nothing = F.lit(None)
    new = loaded.select("bug_id", "snapshot_date", nothing.cast("int").alias("valid_to_id"), F.lit(False).alias("is_current"), F.lit(False).alias("was"), F.lit(True).alias("now"))
    rows = (
        old.unionByName(new)
        .repartition("bug_id")  # serves the grouping and the windows
        .groupBy("bug_id", "snapshot_date")
        .agg(F.max("valid_to_id").alias("valid_to_id"), F.max("is_current").alias("was_current"), F.max("was").alias("was"), F.max("now").alias("now"))
    )
    later = Window.partitionBy("bug_id").orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(
        {"next_day": F.min(F.when(F.col("now"), F.col("snapshot_date"))).over(later), "known": F.max("was").over(Window.partitionBy("bug_id"))}
    )
    moved = ~F.col("valid_to_id").eqNullSafe(date_key(F.date_sub("next_day", 1)))
    return rows.where(replaced | moved).drop("valid_to_id")


def interval_bounds(fact: DataFrame) -> DataFrame:
    """Fact rows with ``valid_from`` and ``valid_to`` as dates (``valid_to`` null when open)."""
    return fact.withColumn("valid_from", key_to_date("valid_from_id")).withColumn("valid_to", key_to_date("valid_to_id"))


def rows_valid_on(fact: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Fact rows valid on each given day, as (as_of_date, row) pairs.

    A row is valid on ``d`` when ``valid_from <= d`` and ``valid_to`` is null
    or ``d <= valid_to``. The days are a short, sorted list (one per snapshot,
    for instance); each row finds the index range of days it covers with two
    array scans and emits one row per covered day, so no join, range join or
    nested loop is needed.
    """
    ordered = sorted(set(days))
    arr = F.array(*[F.lit(d) for d in ordered]) if ordered else F.array().cast("array<date>")
    # Keys sort like their days, and comparing them spares a conversion for each day.
    keys = F.array(*[F.lit(int(d.strftime("%Y%m%d"))) for d in ordered]).cast("array<int>")
    bounded = interval_bounds(fact)
    lo = F.size(F.filter(keys, lambda x: x < F.col("valid_from_id")))
    hi = F.when(F.col("valid_to_id").isNull(), F.lit(len(ordered))).otherwise(
        F.size(F.filter(keys, lambda x: x <= F.col("valid_to_id")))
    )
    covered = bounded.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_hi") > F.col("_lo"))
    return covered.withColumn(
        "as_of_date", F.explode(F.slice(arr, F.col("_lo") + 1, F.col("_hi") - F.col("_lo")))
    ).drop("_lo", "_hi")


def close_current_rows(fact: DataFrame, snapshot_bugs: DataFrame, snapshot_day: datetime.date) -> DataFrame:
    """Close the current row of every bug exported again on ``snapshot_day``.

    The closed row ends the day before; rows of bugs absent from the snapshot
    stay as they are (a bug missing from an export keeps its current row).
    """
    touched = snapshot_bugs.select("bug_id").distinct().withColumn("_again", F.lit(True))
    end_key = date_key(F.date_sub(F.lit(snapshot_day), 1))
    marked = fact.join(touched, "bug_id", "left")
    closing = F.col("is_current") & F.col("_again").isNotNull()
    return marked.select(
        *[
            F.when(closing, end_key).otherwise(F.col("valid_to_id")).alias("valid_to_id") if c == "valid_to_id"
            else (F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current") if c == "is_current" else F.col(c))
            for c in FACT_COLUMNS
        ]
    )


def apply_snapshot(fact: DataFrame, keyed_snapshot: DataFrame) -> DataFrame:
    """Fold one keyed snapshot, newer than every history row, into the history.

    Current rows of the bugs it contains are closed, and each of its rows is
    added as a current, open-ended row. Folding the snapshots one by one in
    day order gives the same history as ``history_rows`` over all of them.
    """
    days = [r[0] for r in keyed_snapshot.select("snapshot_date").distinct().collect()]
    if len(days) != 1:
        raise ValueError("apply_snapshot takes the rows of exactly one snapshot day")
    (day,) = days
    newest = fact.agg(F.max("valid_from_id")).first()[0]
    if newest is not None and newest >= int(day.strftime("%Y%m%d")):
        raise ValueError("apply_snapshot only appends a snapshot newer than the history; reload older days instead")
    closed = close_current_rows(fact, keyed_snapshot, day)
    inserted = history_rows(keyed_snapshot)
    return closed.unionByName(inserted)
