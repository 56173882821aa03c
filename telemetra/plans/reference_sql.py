"""Reference SQL of the jobs whose result plain SQL can state.

Each file in ``sql/`` is named after the job it checks and reads the tables
as views under their own names (readings, car_changes, ...). The SQL states
what a job returns, independently of how the Spark job computes it; it is
used to check the jobs, not to run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
