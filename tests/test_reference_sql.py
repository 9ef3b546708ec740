"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from snapstar.plans import bug_changes, duplicates, history_reports, measures, quality, reports, role_measures, timelines
from snapstar.plans.reference_sql import oracle_queries
from snapstar.plans.warehouse import warehouse_from_exports
from snapstar.sources.landing import discover_new_exports, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(d))]
IN_MEMORY = {
    "staged_snapshot_rows": lambda wh: wh.staged,
    "snapshot_csv_ingest": lambda wh: wh.staged,
    "export_validation_report": lambda wh: wh.report,
    "bug_history_backfill": lambda wh: wh.fact,
    "weekly_snapshot_load": lambda wh: wh.fact,
}
MODULES = (measures, reports, history_reports, quality, bug_changes, role_measures, timelines, duplicates)


def report_of(name: str):
    if name in IN_MEMORY:
        return IN_MEMORY[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, spark):
    tables = data_dir(request.param)
    con = duckdb.connect()
    for t in ("bug_dump_rows", "dump_listing", "held_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables, t)}')")
    return tables, warehouse_from_exports(spark, tables), con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_report_matches_reference_sql(spark, dataset, name):
    tables, wh, con = dataset
    expected = con.sql(oracle_queries()[name]).fetchall()
    if name == "new_export_discovery":
        df = discover_new_exports(
            spark.read.parquet(table_path(tables, "dump_listing")), spark.read.parquet(table_path(tables, "held_files"))
        )
    else:
        df = report_of(name)(wh)
    assert_same_rows(df.collect(), expected, name)
