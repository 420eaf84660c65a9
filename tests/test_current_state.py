"""Part-wise merges, figures kept by differences and ledger-first loads on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from strata.plans import tables

UTC = dt.timezone.utc
SCHEMA = "employee_id long, department_id int, salary double, is_active boolean, updated_at timestamp, landed_at timestamp, landed_file string"


def _batch(spark, rows):
    t = lambda d: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=d)
    return spark.createDataFrame([(i, dep, pay, on, t(d), t(d), "f") for i, dep, pay, on, d in rows], SCHEMA)


def _random_rows(rng, day, n=80):
    return [(rng.randrange(60), rng.choice([1, 2, 3, None]), rng.choice([None, float("nan"), -5.0, 0.1, 0.2, 1000.07]), rng.choice([True, True, None, False]), day + rng.randint(-9, 9)) for _ in range(n)]


def _files(state):
    return {r.part: sorted(Path(state.path, r.run, f"part={r.part}").glob("*.parquet")) for r in state._parts()}


def test_loaded_files_are_not_opened_again(spark, scratch):
    """Files that are in the ledger are overwritten with text that is not Parquet (made up for this test)."""
    landing = f"{scratch}/landing"
    rows = _batch(spark, [(i, 1, 1.0, True, 1) for i in range(10)])
    rows.coalesce(1).write.parquet(landing)
    loader = tables.IncrementalLoader(spark, f"{scratch}/bronze", f"{scratch}/ledger")
    read = lambda: spark.read.schema(rows.schema).parquet(landing)
    run = dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert loader.load(read(), run) == 10
    for file in Path(landing).glob("*.parquet"):
        file.write_text("not a table")
        Path(landing, f".{file.name}.crc").unlink(missing_ok=True)
    assert loader.load(read(), run) == 0
    rows.limit(4).coalesce(1).write.mode("append").parquet(landing)
    assert loader.load(read(), run) == 4
    assert loader.read().count() == 14
