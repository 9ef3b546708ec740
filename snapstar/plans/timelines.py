"""Questions about time over the history: states on any day, backlog flows, ages and active periods.

A bug's state lasts until its next history row, so all of these work on single rows and
their neighbours. None spreads the history over the days that its rows cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import RESOLVED
from snapstar.functions.columns import key_to_date
from snapstar.plans.bug_changes import by_bug
from snapstar.plans.warehouse import Warehouse
from snapstar.session import reliable_checkpoint

# 2^14 registers: estimates are off by 0.8 % on average.
SKETCH_BITS = 14


def with_resolved(wh: Warehouse) -> DataFrame:
    """Fact rows with ``resolved``, whether the resolution is one of the resolved states."""
    names = wh.lookup("status", "resolution").select("resolution_id", F.col("resolution_key").isin(*RESOLVED).alias("resolved"))
    return wh.fact.join(names, "resolution_id")


def bug_state_lookup(wh: Warehouse, questions: DataFrame | None = None) -> DataFrame:
    """The state of a bug on a day, for each question in a table of (bug_id, asked_on).

    Questions and history rows of a bug are sorted together, and each question takes the
    last row before it. A bug without a row by then gives nulls. By default the days of
    all updates are asked for. Repeated questions count once, and those with a null not at all.
    """
    if questions is None:
        questions = wh.staged.select("bug_id", F.to_date("date_updated").alias("asked_on"))
    asked = questions.where("bug_id is not null and asked_on is not null").select("bug_id", F.col("asked_on").alias("day"), F.lit(True).alias("asked")).distinct()
    state = F.struct("valid_from_id", "status_id", "resolution_id", "assignee_id").alias("state")
    rows = wh.fact.select("bug_id", key_to_date("valid_from_id").alias("day"), F.lit(False).alias("asked"), state)
    so_far = Window.partitionBy("bug_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    both = rows.unionByName(asked, allowMissingColumns=True).withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    answers = both.where("asked").select("bug_id", F.col("day").alias("asked_on"), "state.*")
    for role, family in (("status", "status"), ("resolution", "status"), ("assignee", "user")):
        answers = answers.join(wh.lookup(family, role, with_key=False), f"{role}_id", "left")
    names = [F.col(f"{role}_name").alias(role) for role in ("status", "resolution", "assignee")]
    return answers.select("bug_id", "asked_on", key_to_date("valid_from_id").alias("valid_from"), *names)


def backlog_flow_by_category(wh: Warehouse) -> DataFrame:
    """Why the open bugs of a category grew or shrank from one snapshot day to the next.

    A state only changes where a history row starts, so each row is compared with the bug's
    row before it. It counts for its own category and for the one that the bug left.
    """
    before = lambda c: F.lag(c).over(by_bug())
    rows = with_resolved(wh).select(
        "bug_id", "valid_from_id", "category_id", (~F.col("resolved")).alias("open"), before("category_id").alias("from_id"), (~before("resolved")).alias("was_open")
    )
    now, was = F.col("open"), F.coalesce("was_open", F.lit(False))
    stays = F.col("category_id") == F.col("from_id")
    entry = F.when(now & F.col("was_open").isNull(), "opened").when(now & ~was, "reopened").when(now & ~stays, "moved_in")
    leave = F.when(was & ~now, "resolved").when(was & ~stays, "moved_out")
    sides = F.array(F.struct("category_id", entry.alias("flow")), F.struct(F.col("from_id").alias("category_id"), leave.alias("flow")))
    flows = ("opened", "reopened", "moved_in", "resolved", "moved_out")
    counts = (
        rows.select(key_to_date("valid_from_id").alias("snapshot_date"), F.inline(sides))
        .where("flow is not null")
        .groupBy("snapshot_date", "category_id")
        .agg(*(F.count_if(F.col("flow") == f).alias(f) for f in flows))
    )
    # Every category on every snapshot day: both are few, whatever the number of bugs.
    days = wh.staged.where("snapshot_date is not null").agg(F.collect_set("snapshot_date").alias("days"))
    grid = counts.select("category_id").distinct().crossJoin(F.broadcast(days)).select("category_id", F.explode("days").alias("snapshot_date"))
    full = grid.join(counts, ["snapshot_date", "category_id"], "left").fillna(0, flows)
    change = F.expr("opened + reopened + moved_in - resolved - moved_out")
    after = F.sum(change).over(Window.partitionBy("category_id").orderBy("snapshot_date"))
    full = full.withColumn("open_after", after).withColumn("open_before", F.col("open_after") - change)
    return (
        full.where("open_before > 0 or open_after > 0")
        .join(wh.dimension("category"), "category_id")
        .select("snapshot_date", "category_id", "category_name", "open_before", *flows, "open_after")
    )


def time_to_resolution_curve(wh: Warehouse) -> DataFrame:
    """Share of bugs still unresolved at each age in days, per severity (Kaplan-Meier).

    Open bugs count for as long as they were watched, and bugs first exported at some age
    only from then on. Left out are bugs resolved in their first row, and those without a
    submission day or with one after it. Rows with an unknown resolution say nothing.
    """
    # Dealt out by bug first: to find a bug's first row, each task sorts no more than its own bugs.
    rows = with_resolved(wh).where("resolution_id != 0").repartition("bug_id")
    first = F.min(F.struct("valid_from_id", "resolved", "date_submitted_id", "severity_id")).alias("first")
    bugs = rows.groupBy("bug_id").agg(first, F.min(F.when(F.col("resolved"), F.col("valid_from_id"))).alias("resolved_id"), F.max("valid_from_id").alias("last_id"))
    bugs = bugs.where("not first.resolved and first.date_submitted_id != 0 and first.date_submitted_id <= first.valid_from_id")
    age = lambda key: F.datediff(key_to_date(key), key_to_date("first.date_submitted_id"))
    end = age(F.coalesce("resolved_id", "last_id"))
    step = lambda days, risk, resolved: F.struct(days.alias("age_days"), F.lit(risk).alias("risk"), resolved.cast("int").alias("resolved"))
    # A bug is at risk from the day after it is first seen until its last day.
    steps = F.array(step(age("first.valid_from_id") + 1, 1, F.lit(0)), step(end, 0, F.col("resolved_id").isNotNull()), step(end + 1, -1, F.lit(0)))
    ages = bugs.select("first.severity_id", F.inline(steps)).groupBy("severity_id", "age_days").agg(F.sum("risk").alias("risk"), F.sum("resolved").alias("resolved"))
    up_to = Window.partitionBy("severity_id").orderBy("age_days")
    ages = ages.withColumn("at_risk", F.sum("risk").over(up_to)).where("resolved > 0")
    ages = ages.withColumn("unresolved_share", F.product(1 - F.col("resolved") / F.col("at_risk")).over(up_to))
    return ages.join(wh.dimension("severity"), "severity_id").select("severity_id", "severity_name", "age_days", "at_risk", "resolved", "unresolved_share")


def daily_activity(wh: Warehouse) -> DataFrame:
    """Sketches of the bugs updated on each day in each project, and of their reporters."""
    sketch = lambda c: F.hll_sketch_agg(c, SKETCH_BITS)
    known = wh.fact.where("date_updated_id != 0")
    return known.groupBy(key_to_date("date_updated_id").alias("day"), "project_id").agg(sketch("bug_id").alias("bugs"), sketch("reporter_id").alias("reporters"))


def distinct_counts(activity: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct bugs and reporters of each period, per project and (project null) in all.

    ``activity`` is a stored ``daily_activity``; the history isn't read. ``periods`` holds
    (period_start, period_end), both included. Periods may overlap.
    """
    merged = [F.hll_union_agg(c).alias(c) for c in ("bugs", "reporters")]
    days = periods.distinct().where("period_start <= period_end").select("*", F.explode(F.sequence("period_start", "period_end")).alias("day"))
    projects = activity.join(days, "day").groupBy("period_start", "period_end", "project_id").agg(*merged)
    total = projects.groupBy("period_start", "period_end").agg(*merged)
    estimates = [F.hll_sketch_estimate(c).cast("double").alias(f"{c}_estimate") for c in ("bugs", "reporters")]
    return projects.unionByName(total, allowMissingColumns=True).select("period_start", "period_end", "project_id", *estimates)


def distinct_counts_any_period(wh: Warehouse, periods: DataFrame | None = None) -> DataFrame:
    """Distinct bugs and reporters of any periods, by default of the four weeks up to each snapshot day."""
    if periods is None:
        days = wh.staged.where("snapshot_date is not null").select("snapshot_date").distinct()
        periods = days.select(F.date_sub("snapshot_date", 27).alias("period_start"), F.col("snapshot_date").alias("period_end"))
    counts = distinct_counts(reliable_checkpoint(daily_activity(wh)), periods)
    return counts.join(wh.dimension("project"), "project_id", "left").select("period_start", "period_end", "project_id", "project_name", "bugs_estimate", "reporters_estimate")
