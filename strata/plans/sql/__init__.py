"""Reference SQL for DuckDB, one file per job, stating what the job returns.

Each file reads the landed tables as views named after them (``hr_employees``,
``departments``, ...). The SQL is an independent statement of a job's result
used to test it; it is never used to compute the result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Jobs whose result carries the run instant: their SQL states every other column.
RUN_STAMPED = {"workforce_medallion_run": ["_gold_timestamp"], "gold_department_metrics": ["_gold_timestamp"]}


def load(name: str) -> str:
    """The SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(include_run_stamped: bool = False) -> dict[str, str]:
    """SQL per job; jobs stamped with the run instant only when asked for."""
    return {n: load(n) for n in names() if include_run_stamped or n not in RUN_STAMPED}
