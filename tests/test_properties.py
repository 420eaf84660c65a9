"""Laws of the operators checked on generated rows (nulls, NaN and repeats included)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import cleaning
from strata.operators.history import latest_per_key, upsert_latest

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)))
rows = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), values, st.sampled_from([None, "a", "b", ""])), min_size=1, max_size=25
)
SCHEMA = "k int, v double, s string"


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _bag(df):
    return sorted((tuple(_key(x) for x in r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows)
def test_dedup_is_idempotent_and_keeps_every_distinct_row(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = cleaning.dedup_rows(df)
    assert _bag(cleaning.dedup_rows(once)) == _bag(once)
    assert {tuple(map(_key, r)) for r in data} == set(_bag(once))


@SETTINGS
@given(rows)
def test_fills_leave_present_values_alone(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    filled = cleaning.fill_null_strings(cleaning.impute_median(df)).collect()
    for (k, v, s), r in zip(data, filled):
        if k is not None:
            assert r["k"] == k
        if v is not None and not math.isnan(v):
            assert r["v"] == v
        assert r["s"] == (s if s is not None else "N/A")
    present = [v for _, v, _ in data if v is not None and not math.isnan(v)]
    if present:
        assert all(r["v"] is not None and not math.isnan(r["v"]) for r in filled)


versions = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 5), st.integers(0, 3), st.sampled_from(["x", "y", None])), min_size=1, max_size=20
)


@SETTINGS
@given(versions, st.integers(1, 4))
def test_merge_does_not_depend_on_batching(spark, data, parts):
    cols = "employee_id int, updated_at int, landed_at int, name string, landed_file string"
    feed = spark.createDataFrame([(e, u, a, n, f"f{a}") for e, u, a, n in data], cols)
    whole = latest_per_key(feed)
    current = None
    for i in range(parts):
        batch = feed.where(f"updated_at % {parts} = {i}")
        current = latest_per_key(batch) if current is None else upsert_latest(current, batch)
    again = upsert_latest(current, feed)
    assert _bag(current) == _bag(whole) == _bag(again)
