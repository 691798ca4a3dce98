"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes what the query of that name returns,
over views named after the tables (``pings``, ``targets``, ...).  The SQL is
written for DuckDB and serves as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
