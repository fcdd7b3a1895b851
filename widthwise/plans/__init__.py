"""Whole jobs over the input tables, one function per job.

``sql/`` holds plain SQL statements that state what some of these jobs
return, for checking them against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()
