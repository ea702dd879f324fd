"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement lives in ``sql/<job name>.sql`` beside this module and reads the
raw tables as views named after them. Values that come from doubles are typed
through their shortest decimal text, as the jobs do.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Text of the reference statement for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
