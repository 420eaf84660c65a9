"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

TABLES = ("hr_employees", "departments", "budget_lines", "performance_reviews", "trainings", "api_responses", "job_assignments")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def compare(
    df: DataFrame, data_dir: str, sql: str, drop: Sequence[str] = (), places: int = 6
) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows (order ignored, floats rounded)."""
    cols = [c for c in df.columns if c not in drop]
    spark_rows = [tuple(_norm(r[c], places) for c in cols) for r in df.select(*cols).collect()]
    sql_cols, rows = duckdb_rows(data_dir, sql)
    keep = [sql_cols.index(c) for c in cols if c in sql_cols]
    if len(keep) != len(cols):
        missing = [c for c in cols if c not in sql_cols]
        return False, f"columns missing from SQL: {missing}"
    sql_rows = [tuple(_norm(r[i], places) for i in keep) for r in rows]
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (
        f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
