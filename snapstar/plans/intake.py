"""What each export file brings: its day, its new rows, and whether it came late or again."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import DATE_COLUMNS, MAX_LENGTHS, TEXT_COLUMNS
from snapstar.functions.columns import day_from_text
from snapstar.operators.staging import clean_columns
from snapstar.session import reliable_checkpoint


def export_files(raw: DataFrame, fallback_day: datetime.date | None = None) -> DataFrame:
    """(file_name, snapshot_date, dated_by_name, landed_at, lines) of every file with lines in ``raw``.

    A name without a real day counts for ``fallback_day``, or for the day the file landed.
    """
    files = raw.groupBy("file_name").agg(F.max("file_modified").cast("timestamp_ntz").alias("landed_at"), F.count("*").alias("lines"))
    named = day_from_text("file_name")
    other = F.to_date("landed_at") if fallback_day is None else F.lit(fallback_day)
    return files.select("file_name", F.coalesce(named, other).alias("snapshot_date"), named.isNotNull().alias("dated_by_name"), "landed_at", "lines")


def export_file_intake(raw: DataFrame, fallback_day: datetime.date | None = None) -> DataFrame:
    """One row per export file with what it adds to its snapshot day.

    ``rows_cleaned`` are its different lines after cleaning. ``rows_new`` are those that
    no file of the same day held before, so a file sent again has none, and the new rows
    of a day's files add up to the day's rows. ``rows_quarantined`` are those whose bug has
    conflicting or over-long lines on that day, in whichever files. A file is late if one
    of a later day landed before it.
    """
    files = reliable_checkpoint(export_files(raw, fallback_day))
    fields = clean_columns()
    columns = [*TEXT_COLUMNS, *DATE_COLUMNS]
    lines = raw.select("file_name", "bug_id", *(fields[c].alias(c) for c in columns)).distinct()
    # Every different line once, with the files that hold it: few, as only files of one day can share it.
    too_long = F.greatest(*(F.length(c) > limit for c, limit in MAX_LENGTHS.items()))
    rows = (
        lines.join(files.select("file_name", "snapshot_date", "landed_at"), "file_name")
        .groupBy("bug_id", "snapshot_date", *columns)
        .agg(F.min(F.struct("landed_at", "file_name"))["file_name"].alias("first_file"), F.collect_list("file_name").alias("files"))
        .select("bug_id", "snapshot_date", "first_file", "files", too_long.alias("too_long"))
    )
    of_day = Window.partitionBy("bug_id", "snapshot_date")
    broken = (F.count("*").over(of_day) > 1) | F.max("too_long").over(of_day)
    held = rows.withColumn("broken", broken).select("first_file", "broken", F.explode("files").alias("file_name"))
    counts = held.groupBy("file_name").agg(
        F.count("*").alias("rows_cleaned"), F.count_if(F.col("first_file") == F.col("file_name")).alias("rows_new"), F.count_if("broken").alias("rows_quarantined")
    )
    # One row per day, so this window is small however many files there are.
    later = Window.orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("snapshot_date").agg(F.min("landed_at").alias("landed")).select("snapshot_date", F.min("landed").over(later).alias("later_landed"))
    return (
        files.join(counts, "file_name")
        .join(days, "snapshot_date")
        .select(
            *files.columns, "rows_cleaned", "rows_new", "rows_quarantined", F.coalesce(F.col("later_landed") < F.col("landed_at"), F.lit(False)).alias("is_late")
        )
    )
