"""The star schema built in one pass from raw export lines.

``build_warehouse`` runs the whole chain lazily: clean and de-duplicate the
lines, quarantine broken (bug, day) groups, find dimension members and give
them keys, resolve every role to its key and derive the validity intervals.
The cleaned rows and the member tables are checkpointed (the cleaned rows
feed every table; member keys must not change if a task is recomputed);
everything else is one Spark plan per report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.config import SINGLE_SOURCE_DIMENSIONS, STAGED_COLUMNS
from snapstar.functions.columns import match_key
from snapstar.operators.dimensions import (
    calendar_days,
    calendar_rows,
    name_dimension,
    name_member_candidates,
    new_name_members,
    new_os_members,
    os_dimension,
    os_member_candidates,
    unknown_calendar_row,
   
)
from snapstar.operators.history import attach_keys, fact_rows
from snapstar.operators.staging import stage_snapshot_rows
from snapstar.operators.validation import checked_rows, kept_rows, quarantined_rows, validation_report
from snapstar.session import reliable_checkpoint
from snapstar.sources.landing import read_dump_rows, table_path


# Key and name columns of each dimension table.
DIMENSION_COLUMNS = {
    "project": ("project_id", "project_name"),
    "priority": ("priority_id", "priority_name"),
    "severity": ("severity_id", "severity_name"),
    "reproducibility": ("reproducibility_id", "reproducibility_name"),
    "category": ("category_id", "category_name"),
    "user": ("user_id", "user_name"),
    "version": ("version_id", "version_name"),
    "status": ("status_id", "status_name"),
}


@dataclass
class Warehouse:
    """Tables of one warehouse state, as lazy DataFrames.

    ``checked`` has the cleaned rows and whether each is ``quarantined``.
    """

    checked: DataFrame
    report: DataFrame
    kept: DataFrame
    name_members: DataFrame
    os_members: DataFrame
    calendar: DataFrame
    fact: DataFrame
    member_counts: dict[str, int] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.fact.sparkSession

    @property
    def staged(self) -> DataFrame:
        """The cleaned rows."""
        return self.checked.select(*STAGED_COLUMNS)

    def dimension(self, family: str) -> DataFrame:
        """A name-keyed dimension table: (``<x>_id``, ``<x>_name``), key 0 included."""
        id_col, name_col = DIMENSION_COLUMNS[family]
        return name_dimension(self.name_members, family, id_col, name_col)

    def dim_os(self) -> DataFrame:
        return os_dimension(self.os_members)

    def single_source_dimensions(self) -> DataFrame:
        """Project, priority, severity, reproducibility and category members in one table."""
        spark = self.spark
        unknown = spark.createDataFrame(
            [(d, 0, "Unknown") for d in SINGLE_SOURCE_DIMENSIONS], "dimension string, member_id bigint, name string"
        )
        return unknown.unionByName(
            self.name_members.where(F.col("dimension").isin(list(SINGLE_SOURCE_DIMENSIONS))).select(
                "dimension", "member_id", "name"
            )
        )

    def lookup(self, family: str, role: str, with_key: bool = True) -> DataFrame:
        """A role view of a dimension: (``<role>_id``, ``<role>_name`` [, ``<role>_key``]).

        """
        id_col, name_col = DIMENSION_COLUMNS[family]
        dim = self.dimension(family).select(
            F.col(id_col).alias(f"{role}_id"), F.col(name_col).alias(f"{role}_name")
        )
        if with_key:
            dim = dim.withColumn(f"{role}_key", match_key(f"{role}_name"))
        return dim

    def os_lookup(self) -> DataFrame:
        """The OS dimension with match keys of its three parts."""
        dim = self.dim_os()
        for c in ("os_platform", "os_name", "os_version"):
            dim = dim.withColumn(f"{c}_key", match_key(c))
        return dim


def member_counts(name_members: DataFrame, os_members: DataFrame) -> dict[str, int]:
    """Rows per dimension family; the tables are materialised, so this is cheap."""
    counts = {r["dimension"]: int(r["n"]) for r in name_members.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts["os"] = int(os_members.count())
    return counts


def build_warehouse(raw: DataFrame, materialize_fact: bool = True) -> Warehouse:
    """Build every warehouse table from raw export lines (``bug_dump_rows`` shape).

    The checked rows and (with ``materialize_fact``) the fact are written to the
    shared checkpoint folder: each feeds several tables or reports, and reading
    them back is cheaper than cleaning, checking and joining again. The raw lines
    are shuffled once, to their bugs, where repeats, conflicts and the bug's next
    day are all found.
    """
    spark = raw.sparkSession
    checked = reliable_checkpoint(checked_rows(stage_snapshot_rows(raw)))
    report = reliable_checkpoint(validation_report(quarantined_rows(checked)))
    kept = kept_rows(checked)
    names = new_name_members(name_member_candidates(kept), None)
    oses = new_os_members(os_member_candidates(kept), None)
    counts = member_counts(names, oses)
    calendar = unknown_calendar_row(spark).unionByName(calendar_rows(calendar_days(kept)))
    fact = fact_rows(attach_keys(kept, names, oses), F.col("next_day"))
    if materialize_fact:
        fact = reliable_checkpoint(fact)
    return Warehouse(checked, report, kept.select(*STAGED_COLUMNS), names, oses, calendar, fact, counts)


def warehouse_from_exports(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Warehouse of the ``bug_dump_rows`` table found in ``tables_dir``."""
    return build_warehouse(read_dump_rows(spark, tables_dir))


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(file, size, modification time) of every file below ``path``: changes when the input does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


class WarehouseCache:
    """Built warehouses shared by the reports of one session.

    Reports over the same, unchanged input read one build instead of each
    cleaning and keying the exports again, as a reporting model is refreshed
    once and queried many times. An entry is reused only while the input
    files keep their size and modification time and the session is the same.
    """

    def __init__(self) -> None:
        self._entries: dict[tuple, Warehouse] = {}

    def get(self, spark: SparkSession, tables_dir: str) -> Warehouse:
        path = table_path(tables_dir, "bug_dump_rows")
        key = (id(spark), spark.sparkContext.applicationId, input_signature(spark, path))
        wh = self._entries.get(key)
        if wh is None:
            wh = warehouse_from_exports(spark, tables_dir)
            self._entries = {k: v for k, v in self._entries.items() if k[1] == key[1]}
            self._entries[key] = wh
        return wh


SHARED_WAREHOUSES = WarehouseCache()
