"""Clean raw export lines into typed snapshot rows.

A raw line carries ``bug_id``, the ``file_name`` it came from and the export
fields as text. Cleaning is one projection: missing-value tokens become null,
nulls become ``Unknown``, seven label columns are lower-cased, the two dates
are parsed strictly, and the snapshot day is read from the file name. The rows
are then dealt to tasks by bug and sorted there, which puts exact repeats,
including those of whole files sent twice, side by side. Later steps that look at
one bug or one of its days find the rows in place and in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import DATE_COLUMNS, LOWERCASE_COLUMNS, NA_TOKENS, STAGED_COLUMNS, TEXT_COLUMNS
from snapstar.functions.columns import day_from_text, fill_unknown, parse_timestamp_ntz


def clean_columns(na_tokens: Iterable[str] = NA_TOKENS) -> dict[str, F.Column]:
    """Expressions that turn raw text fields into cleaned values, by column."""
    tokens = list(na_tokens)
    exprs: dict[str, F.Column] = {}
    for c in TEXT_COLUMNS:
        filled = fill_unknown(c, tokens)
        exprs[c] = F.lower(filled) if c in LOWERCASE_COLUMNS else filled
    for c in DATE_COLUMNS:
        exprs[c] = parse_timestamp_ntz(c)
    return exprs


def clean_snapshot_rows(raw: DataFrame, na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Cleaned rows, one per raw line, stamped with the snapshot day of the file.

    The snapshot day is the first ``YYYY-MM-DD`` of the file name alone; lines
    of a file whose name carries no valid day get a null day.
    """
    exprs = clean_columns(na_tokens)
    return raw.select(
        F.col("bug_id").cast("long").alias("bug_id"),
        day_from_text("file_name").alias("snapshot_date"),
        *[exprs[c].alias(c) for c in TEXT_COLUMNS + DATE_COLUMNS],
    )


def distinct_rows(rows: DataFrame, key: Sequence[str] = ("bug_id", "snapshot_date")) -> DataFrame:
    """Every different cleaned row once, each bug's rows in one task and sorted by ``key``.

    With the day first in ``key``, rows can be stored by day without another sort. A
    sort needs less memory than a hash table of whole rows, and can spill.
    """
    alike = Window.partitionBy(*key, *(c for c in STAGED_COLUMNS if c not in key)).orderBy("bug_id")
    dealt = rows.select(*STAGED_COLUMNS).repartition("bug_id")
    return dealt.withColumn("_copy", F.row_number().over(alike)).where(F.col("_copy") == 1).drop("_copy")


def stage_snapshot_rows(raw: DataFrame, na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Typed, cleaned, de-duplicated snapshot rows (one per distinct cleaned line).

    Conflicting lines of one bug on one day all stay; the validation step
    decides about them.
    """
    return distinct_rows(clean_snapshot_rows(raw, na_tokens))
