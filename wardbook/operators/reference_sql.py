"""Independent DuckDB statements of what each checked query returns.

Each ``sql/<query>.sql`` file states one query over the raw feeds (views
named after their tables) on top of ``sql/accepted_tables.sql``, which
re-derives the accepted tables in plain SQL.  The tests run both engines on
the same files and compare results; the statements are never used to
compute anything in Spark.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_PREFIX = "accepted_tables"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _PREFIX)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    prefix = (_DIR / f"{_PREFIX}.sql").read_text()
    body = (_DIR / f"{name}.sql").read_text()
    return prefix.rstrip() + "\n" + body
