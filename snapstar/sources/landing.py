"""Landing sources: the raw export table, export CSV files and the file catalogue.

Every reader returns raw lines in one shape, ``bug_id``, ``file_name``,
``file_modified`` and the export fields as text, so one cleaning step serves
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.config import CSV_HEADERS, DATE_COLUMNS, TEXT_COLUMNS
from snapstar.functions.columns import day_from_text

RAW_COLUMNS = ("bug_id", "file_name", "file_modified") + TEXT_COLUMNS + DATE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines of the ``bug_dump_rows`` table."""
    return spark.read.parquet(table_path(tables_dir, "bug_dump_rows")).select(*RAW_COLUMNS)


def read_export_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """Raw lines of export CSV files, columns bound by each file's header.

    Every field is read as text with one all-string schema of 19 positional
    columns; a file's own header line is recognised by its content (all of its
    fields are header names and one is ``Id``) and tells which position holds
    which column, so files may order their columns differently. A header that
    lacks a column fails the job. ``multi_line`` keeps quoted line breaks inside
    a field; turn it off for very large files without them, so they can be split.
    """
    n = len(CSV_HEADERS)
    positions = [f"_c{i}" for i in range(n)]
    schema = ", ".join(f"{p} string" for p in positions)
    lines = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("multiLine", str(multi_line).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
        .withColumn("file_name", F.col("_metadata.file_name"))
        .withColumn("file_modified", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    )
    return bind_csv_headers(lines, positions)


def bind_csv_headers(lines: DataFrame, positions: list[str]) -> DataFrame:
    """Map positional CSV fields to export columns using each file's header line."""
    names = list(CSV_HEADERS)
    fields = F.array(*[F.col(p) for p in positions])
    is_header = F.forall(fields, lambda x: x.isNull() | x.isin(names)) & F.array_contains(fields, "Id")
    tagged = lines.withColumn("_fields", fields).withColumn("_is_header", is_header)
    # One header row per file, with the place of each column: bounded by the number of files.
    headers = tagged.where("_is_header").groupBy("file_name").agg(F.first("_fields").alias("_header"))
    present = F.filter("_header", lambda h: h.isNotNull())
    missing = F.filter(F.array(*[F.lit(h) for h in names]), lambda h: ~F.array_contains(present, h))
    places = F.array(*[F.array_position("_header", h).cast("int") for h in names])
    # Header lines are checked with the others, so a file with nothing else fails too.
    body = tagged.join(F.broadcast(headers.select("file_name", "_header", places.alias("_places"), missing.alias("_missing"))), "file_name", "left")
    checked = body.withColumn(
        "_is_line",
        F.when(F.col("_header").isNull(), F.raise_error(F.concat(F.lit("export file without header: "), F.col("file_name"))))
        .when(F.size("_missing") > 0,
              F.raise_error(F.concat(F.lit("export header lacks "), F.array_join("_missing", ", "), F.lit(" in "), F.col("file_name"))))
        .otherwise(~F.col("_is_header")),
    )
    field = {c: F.get("_fields", F.get("_places", F.lit(i)) - 1) for i, c in enumerate(CSV_HEADERS.values())}
    out = [field.pop("bug_id").cast("long").alias("bug_id"), "file_name", "file_modified", *[value.alias(c) for c, value in field.items()]]
    return checked.where(F.col("_is_line")).select(*out).select(*RAW_COLUMNS)


def discover_new_exports(listing: DataFrame, held: DataFrame, token: str = "tracker-dump") -> DataFrame:
    """Listed export files that match the dump pattern and are not held locally.

    A path matches when it contains ``token`` and ends in ``.csv``, both case
    sensitive; it is new when no held file has exactly that name.
    """
    matching = listing.where(F.col("path").contains(token) & F.col("path").endswith(".csv"))
    fresh = matching.join(held.select(F.col("file_name").alias("path")), "path", "left_anti")
    return fresh.select(
        "path",
        day_from_text("path").alias("snapshot_date"),
        F.col("size_bytes").cast("long").alias("size_bytes"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )
