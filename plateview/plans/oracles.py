"""Reference SQL (DuckDB dialect) stating what each query returns.

``sql/clean_inspections.sql``, ``sql/profiles.sql`` and ``sql/history.sql``
define the cleaned rows, profile scalars and positioned history as plain SQL
over the raw tables; ``sql/queries/<name>.sql`` states one query's result over
those. The tests run each statement in DuckDB over the same Parquet tables,
registered as views under their table names, and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text()


def oracle_queries() -> dict[str, str]:
    """Query name to one self-contained DuckDB statement."""
    out = {}
    for path in sorted((SQL_DIR / "queries").glob("*.sql")):
        body = path.read_text()
        uses_base = any(f" {t}" in body for t in ("clean", "profiles", "history"))
    return out
