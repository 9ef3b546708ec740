"""The star as eleven tables whose required columns are always filled.

The tables exist from the start: every dimension with its unknown member, the fact
without rows. Rows are checked as they are written: one that lacks a required value
goes to a partition of its own, named for the missing columns, which readers of the
table never see. So no second pass over the data is needed, and refused rows stay
at hand with their reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.config import OS_PARTS
from snapstar.operators.dimensions import name_dimension, os_dimension, unknown_calendar_row
from snapstar.plans.warehouse import DIMENSION_COLUMNS, Warehouse
from snapstar.sources.warehouse_io import FACT_SCHEMA, NAME_MEMBER_SCHEMA, OS_MEMBER_SCHEMA, table

FACT = "fact_bug"
#: Columns of each table. Those of dimensions are all required.
STAR = {
    "calendar": "date_id int, date date, day int, month int, year int",
    **{family: f"{key} bigint, {name} string" for family, (key, name) in DIMENSION_COLUMNS.items()},
    "os": "os_id bigint, " + ", ".join(f"{part} string" for part in OS_PARTS),
    FACT: FACT_SCHEMA.removesuffix(", snapshot_date date"),
}
REQUIRED = {name: [c.split()[0] for c in schema.split(", ")] for name, schema in STAR.items()} | {FACT: ["bug_fact_key", "bug_id", "is_current", "summary"]}
ACCEPTED = "nothing"


def write_rows(rows: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Write rows of one table; those that lack a required value are kept apart."""
    lacking = F.concat_ws(",", *(F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[name]))
    columns = [c.split()[0] for c in STAR[name].split(", ")]
    placed = rows.select(*columns, F.when(lacking == "", ACCEPTED).otherwise(lacking).alias("missing"))
    # Whole replacement, also where the session replaces single partitions by default.
    placed.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("missing").parquet(table(root, name))


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(f"{STAR[name]}, missing string").parquet(table(root, name))


def read_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a table; all their required columns are filled."""
    return _stored(spark, root, name).where(F.col("missing") == ACCEPTED).drop("missing")


def refused_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows that were not let into a table, with the required columns they lack."""
    return _stored(spark, root, name).where(F.col("missing") != ACCEPTED)


def create_star(spark: SparkSession, root: str) -> None:
    """Create all eleven tables, each dimension with its unknown member."""
    names, systems = spark.createDataFrame([], NAME_MEMBER_SCHEMA), spark.createDataFrame([], OS_MEMBER_SCHEMA)
    write_rows(unknown_calendar_row(spark), root, "calendar")
    for family, columns in DIMENSION_COLUMNS.items():
        write_rows(name_dimension(names, family, *columns), root, family)
    write_rows(os_dimension(systems), root, "os")
    write_rows(spark.createDataFrame([], STAR[FACT]), root, FACT)


def load_star(wh: Warehouse, root: str) -> None:
    """Add members that the tables don't have yet, then replace the fact."""
    dimensions = {family: wh.dimension(family) for family in DIMENSION_COLUMNS} | {"os": wh.dim_os(), "calendar": wh.calendar}
    for name, rows in dimensions.items():
        key = REQUIRED[name][0]
        write_rows(rows.join(read_rows(wh.spark, root, name).select(key), key, "left_anti"), root, name)
    write_rows(wh.fact, root, FACT, "overwrite")


def table_rows(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, column_name, rows, missing) of every required column."""

    def counted(name: str) -> DataFrame:
        columns = REQUIRED[name]
        counts = read_rows(spark, root, name).agg(F.count("*").alias("rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        each = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns))
        return counts.select(F.lit(name).alias("table_name"), "rows", F.inline(each)).select("table_name", "column_name", "rows", "missing")

    return reduce(DataFrame.union, map(counted, STAR))


def warehouse_required_values(wh: Warehouse, root: str) -> DataFrame:
    """Create the star at ``root``, load a warehouse into it and count missing required values.

    One row per required column, with the rows of its table before and after the load.
    """
    create_star(wh.spark, root)
    # 29 rows.
    before = wh.spark.createDataFrame(table_rows(wh.spark, root).drop("missing").collect(), "table_name string, column_name string, rows_before bigint")
    load_star(wh, root)
    after = table_rows(wh.spark, root).withColumnRenamed("rows", "rows_after")
    return before.join(after, ["table_name", "column_name"])
