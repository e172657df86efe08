"""Reports, validators, audits and batch table updates over marketplace snapshots.

Where plain SQL can state what a job returns, the statement is kept in
``sql/<job>.sql`` (DuckDB dialect, over the tables as views) and the tests
compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
