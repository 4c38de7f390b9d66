"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file is an independent, single-statement
specification of a job over views named after the tables. Tests run it
in DuckDB and compare with the Spark job; it is never used to compute
results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
