"""What happens to single bugs between exports: changes, resolutions and workflow steps.

The exports repeat every bug week after week, so the history holds far more rows than
events. Each report here finds its events in one pass over a bug's rows in day order
and works on those alone from then on; names are joined last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import FACT_ROLES, NAME_DIMENSIONS, RESOLVED, UNKNOWN
from snapstar.functions.columns import key_to_date
from snapstar.plans.warehouse import Warehouse


def by_bug() -> Window:
    """The rows of one bug in day order; at most one row per export day."""
    return Window.partitionBy("bug_id").orderBy("valid_from_id")


def member_labels(wh: Warehouse) -> DataFrame:
    """(family, member_id, label) of every dimension member, for joining names of any role at once."""
    names = wh.name_members.select(F.col("dimension").alias("family"), "member_id", F.col("name").alias("label"))
    os = wh.dim_os().select(F.lit("os").alias("family"), F.col("os_id").alias("member_id"), F.concat_ws(" / ", "os_platform", "os_name", "os_version").alias("label"))
    unknown = wh.spark.createDataFrame([(family, 0, UNKNOWN) for family in NAME_DIMENSIONS], "family string, member_id bigint, label string")
    return names.union(os).union(unknown)


def bug_change_log(wh: Warehouse) -> DataFrame:
    """One row for each attribute that differs from the same bug's previous export.

    Labels are compared by dimension key, so case and trailing spaces are no change;
    the summary is compared as text. Losing a value and regaining it are two changes.
    """
    families = {role: family for role, (family, _) in FACT_ROLES.items()} | {"os": "os"}
    before = lambda c: F.lag(c).over(by_bug()).alias(f"before_{c}")
    keys = [f"{role}_id" for role in families]
    rows = wh.fact.select("bug_id", "valid_from_id", "summary", *keys, *map(before, ["valid_from_id", "summary", *keys]))

    def change(attribute: str, family: str | None, column: str) -> Column:
        old, new = F.col(f"before_{column}"), F.col(column)
        text = family is None
        nothing = F.lit(None)
        found = F.struct(
            F.lit(attribute).alias("attribute"),
            F.lit(family).cast("string").alias("family"),
            (nothing if text else old).cast("long").alias("old_id"),
            (nothing if text else new).cast("long").alias("new_id"),
            (old if text else nothing).cast("string").alias("old_text"),
            (new if text else nothing).cast("string").alias("new_text"),
        )
        return F.when(~old.eqNullSafe(new), found)

    changes = F.array_compact(F.array(*(change(role, family, f"{role}_id") for role, family in families.items()), change("summary", None, "summary")))
    found = rows.where("before_valid_from_id is not null").select("bug_id", "valid_from_id", "before_valid_from_id", F.inline(changes))
    labels = member_labels(wh)
    for side in ("old", "new"):
        found = found.join(labels.select("family", F.col("member_id").alias(f"{side}_id"), F.col("label").alias(f"{side}_label")), ["family", f"{side}_id"], "left")
    return found.select(
        "bug_id",
        key_to_date("valid_from_id").alias("changed_on"),
        "attribute",
        key_to_date("before_valid_from_id").alias("previous_on"),
        F.coalesce("old_text", "old_label").alias("old_value"),
        F.coalesce("new_text", "new_label").alias("new_value"),
    )


def bug_resolution_dates(wh: Warehouse) -> DataFrame:
    """When each resolved bug was resolved, as the exports show it.

    ``resolved_on`` is the first export of the last unbroken run of resolved states, and
    ``open_until`` the export just before it; without one the bug was resolved before it
    was first exported. Exports with an unknown resolution say nothing and are skipped.
    """
    labels = wh.lookup("status", "resolution").where("resolution_id != 0")
    known = wh.fact.join(labels, "resolution_id").select(
        "bug_id", "valid_from_id", "is_current", "date_submitted_id", "resolution_name", F.col("resolution_key").isin(*RESOLVED).alias("resolved")
    )
    rows = known.withColumn("was", F.lag("resolved").over(by_bug()))
    starts = F.col("resolved") & ~F.coalesce("was", F.lit(False))
    now = F.col("is_current") & F.col("resolved")
    bugs = rows.groupBy("bug_id").agg(
        F.max(F.when(now, F.col("resolution_name"))).alias("resolution"),
        F.max(F.when(now, F.col("date_submitted_id"))).alias("submitted"),
        key_to_date(F.max(F.when(~F.col("resolved"), F.col("valid_from_id")))).alias("open_until"),
        key_to_date(F.max(F.when(starts, F.col("valid_from_id")))).alias("resolved_on"),
        F.count_if(~F.col("resolved") & F.col("was")).cast("int").alias("times_reopened"),
    )
    days = F.when(F.col("open_until").isNotNull(), F.datediff("resolved_on", key_to_date("submitted")))
    return bugs.where("resolution is not null").select("bug_id", "resolution", "open_until", "resolved_on", "times_reopened", days.alias("days_to_resolution"))


def workflow_step_times(wh: Warehouse) -> DataFrame:
    """How long bugs stay in a workflow status, by the status that follows.

    A stay is an unbroken run of exports with one status. Exports without a status or
    without the bug don't end it. The last stay of a bug lasts until the latest export
    and has no next status.
    """
    last = wh.fact.agg(F.max("valid_from_id").alias("last_id"))
    rows = wh.fact.where("status_id != 0").select("bug_id", "valid_from_id", "status_id", F.lag("status_id").over(by_bug()).alias("before"))
    stays = rows.where("before is null or before != status_id").select(
        "bug_id", "status_id", "valid_from_id", F.lead("status_id").over(by_bug()).alias("next_id"), F.lead("valid_from_id").over(by_bug()).alias("end_id")
    )
    days = F.datediff(key_to_date(F.coalesce("end_id", "last_id")), key_to_date("valid_from_id"))
    steps = (
        stays.crossJoin(last)  # one row
        .groupBy("status_id", "next_id")
        .agg(F.count("*").alias("stays"), F.count_distinct("bug_id").alias("bugs"), F.avg(days).alias("mean_days"), F.max(days).alias("max_days"))
    )
    names = wh.dimension("status")
    following = names.select(F.col("status_id").alias("next_id"), F.col("status_name").alias("next_status"))
    return steps.join(names, "status_id").join(following, "next_id", "left").select(F.col("status_name").alias("status"), "next_status", "stays", "bugs", "mean_days", "max_days")
