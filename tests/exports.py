"""Small exports made up for tests: a line states only the fields that matter to it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from snapstar.config import DATE_COLUMNS, TEXT_COLUMNS

FIELDS = [*TEXT_COLUMNS, *DATE_COLUMNS]
SCHEMA = "bug_id bigint, file_name string, file_modified timestamp_ntz, " + ", ".join(f"{c} string" for c in FIELDS)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def line(bug: int, file: str, landed: str | None = None, **fields: str) -> tuple:
    """A raw line of a file; a bare day names the file of that day, which landed on it."""
    name = f"tracker-dump-{file}-a.csv" if len(file) == 10 else file
    return bug, name, datetime.datetime.fromisoformat(landed or file), *(fields.get(c) for c in FIELDS)


def raw_lines(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    return spark.createDataFrame(lines, SCHEMA)
