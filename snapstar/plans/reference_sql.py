"""Reference SQL of the reports, for checking the Spark jobs against DuckDB.

``sql/warehouse_ctes.sql`` builds the whole warehouse from the raw
``bug_dump_rows`` table as common table expressions; each ``sql/<report>.sql``
appends the report's own SELECT. The SQL is an independent statement of what
each report returns, run by the tests over the same input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Reports whose SQL is the same as another report's.
SAME_AS = {
    "weekly_snapshot_load": "bug_history_backfill",
    "snapshot_csv_ingest": "staged_snapshot_rows",
}

# The catalogue report does not read the warehouse.
STANDALONE = {"new_export_discovery"}


def report_sql(name: str) -> str:
    """Full DuckDB SQL of one report."""
    name = SAME_AS.get(name, name)
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name in STANDALONE:
        return body
    prefix = (SQL_DIR / "warehouse_ctes.sql").read_text()
    tail = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    if tail.lstrip().startswith(","):
        return prefix.rstrip() + tail + "\n"
    return prefix + tail + "\n"


def oracle_queries() -> dict[str, str]:
    """Every report that has reference SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "warehouse_ctes")
    names += sorted(SAME_AS)
    return {n: report_sql(n) for n in names}
