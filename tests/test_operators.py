"""Operator semantics on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from strata.functions import stats
from strata.functions.values import parse_date_text, text_to_double
from strata.operators import cleaning, quality
from strata.operators.history import latest_per_key, upsert_latest

NAN = float("nan")


def test_normalize_column_names_keeps_runs_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Employee ID` int, `a - b` int, `Dot.Name` int")
    assert cleaning.normalize_column_names(df).columns == ["employee_id", "a___b", "dot.name"]
    twice = cleaning.normalize_column_names(cleaning.normalize_column_names(df))
    assert twice.columns == ["employee_id", "a___b", "dot.name"]
    with pytest.raises(ValueError, match="normalize"):
        cleaning.normalize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_dedup_treats_null_and_nan_as_equal(spark):
    rows = [(1, None, NAN), (1, None, NAN), (1, "x", 1.0), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, s string, v double")
    assert cleaning.dedup_rows(df).count() == 3
    assert cleaning.dedup_rows(cleaning.dedup_rows(df)).count() == 3


def test_impute_median_takes_lower_middle_and_casts_back(spark):
    rows = [(1, 1.0, None), (2, 2.0, None), (3, None, None), (4, NAN, None), (None, 4.0, None), (2, 3.0, None)]
    df = spark.createDataFrame(rows, "i int, d double, empty double")
    out = cleaning.impute_median(df).collect()
    # i: 1, 2, 2, 3, 4 -> 2; d: 1, 2, 3, 4 -> 2.0; empty stays null.
    assert [r["i"] for r in out] == [1, 2, 3, 4, 2, 2]
    assert [r["d"] for r in out] == [1.0, 2.0, 2.0, 2.0, 4.0, 3.0]
    assert all(r["empty"] is None for r in out)
    assert dict(cleaning.impute_median(df).dtypes)["i"] == "int"


def test_fill_null_strings_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None, ""), ("a", None)], "a string, b string")
    assert [tuple(r) for r in cleaning.fill_null_strings(df).collect()] == [("N/A", ""), ("a", "N/A")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-06-01", dt.date(2019, 6, 1)),
        (" 2019-06-01", dt.date(2019, 6, 1)),
        ("2019-06-01 00:00:00", dt.date(2019, 6, 1)),
        ("2019-6-1", dt.date(2019, 6, 1)),
        ("2019-06-01T08:00", dt.date(2019, 6, 1)),
        ("01/06/2019", None),
        ("00/00/0000", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_date_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "h string")
    assert df.select(parse_date_text("h")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 85000.50 ", 85000.5), ("-1e3", -1000.0), ("NaN", NAN), ("Infinity", math.inf), ("85.000,50", None), ("", None), ("85000d", None)],
)
def test_text_to_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(text_to_double("t")).first()[0]
    if expected is not None and math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == expected


def _brute_lower_median(values):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    return v[(len(v) + 1) // 2 - 1] if v else None


def _brute_linear(values, p):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in [None, 1, 2, 3]:
        n = rnd.randint(1, 60)
        for _ in range(n):
            x = rnd.choice([None, NAN, float(rnd.randint(0, 20)), rnd.random() * 100])
            rows.append((g, x))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r["g"]: r
        for r in stats.linear_quantiles(df, "v", ["g"], {"p50": 0.5, "p90": 0.9, "p10": 0.1}, buckets=4).collect()
    }
    low = {r["g"]: r["m"] for r in stats.order_statistics(df, "v", ["g"], {"m": stats.lower_median_rank}, buckets=3).collect()}
    for g in [None, 1, 2, 3]:
        vals = [v for k, v in rows if k == g]
        if _brute_lower_median(vals) is None:
            assert g not in got
            continue
        assert low[g] == _brute_lower_median(vals)
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p10", 0.1)]:
            assert got[g][name] == pytest.approx(_brute_linear(vals, p))


def _edge_case_departments(spark):
    return spark.createDataFrame([(10, "Eng", "M1"), (20, "HR", "M2"), (30, "Ops", "M3")], "department_id int, name string, manager string")


def _edge_case_employees(spark):
    # Made-up employees covering rank ties, an inclusive threshold, a copy, fills, a null and an unmatched key.
    rows = [
        (1, "Ana", 10, 100.0, 4.5),
        (2, "Bo", 10, 100.0, 4.0),
        (2, "Bo", 10, 100.0, 4.0),
        (3, None, 10, 70.0, None),
        (4, "Di", 20, None, 3.0),
        (5, "Ed", None, 50.0, 2.0),
        (6, "Flo", 99, 80.0, 3.9),
    ]
    return spark.createDataFrame(rows, "employee_id int, name string, department_id int, salary double, score double")


@pytest.mark.parametrize("form", ["as built", "repartitioned", "read from files", "large groups"])
def test_validation_keeps_one_of_each_valid_row(spark, scratch, form, monkeypatch):
    # Invented stock batch: 40 good rows with 1 to 3 copies each, one key with two versions, one gap, one low value.
    good = [(f"sku{k}", k % 7, float(k)) for k in range(40) for _ in range(1 + k % 3)]
    bad = [("twice", 1, 2.0), ("twice", 2, 2.0), ("gap", None, 3.0), ("low", 1, -0.5)]
    df = spark.createDataFrame(good + bad, "sku string, shelf int, weight double")
    if form == "large groups":
        monkeypatch.setattr(quality, "COPIES_PER_TASK", 2)
    if form == "repartitioned":
        df = df.repartition(8)
    if form == "read from files":
        df.repartition(5).write.parquet(f"{scratch}/stock")
        df = spark.read.parquet(f"{scratch}/stock")
    result = quality.validate(df, ["shelf"], [("weight", 0.0, None)], ["sku"])
    assert sorted(r["sku"] for r in result.accepted.select("sku").collect()) == sorted(f"sku{k}" for k in range(40))
    reasons = {(r["sku"], tuple(r["failed_rules"])) for r in result.quarantined.collect()}
    assert {x for x in reasons if not x[0].startswith("sku")} == {("twice", ("unique:sku",)), ("gap", ("not_null:shelf",)), ("low", ("range:weight",))}
    assert result.quarantined.count() == len(good) + len(bad) - 40
    report = {(r["rule"], r["column_name"]): r["violations"] for r in result.report.collect()}
    assert report == {("not_null", "shelf"): 1, ("range", "weight"): 1, ("unique", "sku"): 2 + sum(1 + k % 3 for k in range(40) if k % 3)}


def test_redaction_goes_left_to_right(spark):
    # Invented contact details.
    df = spark.createDataFrame([("+55 (11) 91234-5678.ana@x.com",), ("a@b.co, 123.456.789-00!",), ("none",), (None,)], "t string")
    got = [(r["o"], r["n"]) for r in cleaning.redact_text(df, "t", "o", "n").collect()]
    assert got == [("[PHONE][EMAIL]", 2), ("[EMAIL], [CPF]!", 2), ("none", 0), (None, 0)]


def test_null_and_range_reports(spark):
    df = spark.createDataFrame([(1, NAN, ""), (None, -1.0, None), (3, 6.0, "x")], "a int, b double, c string")
    nulls = {r["column_name"]: (r["nulls"], r["nans"], r["passed"]) for r in quality.null_report(df, ["a", "b"]).collect()}
    assert nulls == {"a": (1, 0, False), "b": (0, 1, False), "c": (1, 0, True)}
    report = quality.range_report({"t": df}, [quality.RangeRule("t", "b", 0.0, 5.0)]).first()
    assert (report["violations"], report["passed"]) == (3, False)


def test_upsert_is_idempotent_and_order_free(spark):
    cols = "employee_id int, name string, updated_at int, landed_at int, landed_file string"
    a = spark.createDataFrame([(1, "old", 1, 1, "f1"), (2, "x", 1, 1, "f1")], cols)
    b = spark.createDataFrame([(1, "new", 2, 2, "f2"), (1, "older", 0, 3, "f3")], cols)
    first = upsert_latest(latest_per_key(a), b)
    again = upsert_latest(first, b)
    other = upsert_latest(latest_per_key(b), a)
    def as_set(df):
        return sorted(tuple(r) for r in df.collect())

    assert as_set(first) == as_set(again) == as_set(other)
    assert dict((r["employee_id"], r["name"]) for r in first.collect()) == {1: "new", 2: "x"}


def test_feature_transform_fills_from_the_department_or_overall(spark):
    from strata.plans.jobs import employee_features

    # Invented rows: a department with three salaries and a gap, and one whose only salary is missing.
    rows = [(k, " night  shift", pay, "2015-01-01", 3.0) for k, pay in enumerate([30000.0, 40000.0, 70000.0, None])]
    rows.append((9, "LOADING dock", None, "2030-05-05", None))
    df = spark.createDataFrame(rows, "employee_id int, department string, salary double, hire_date string, score double")
    out = {r["employee_id"]: r for r in employee_features(df).collect()}
    assert (out[3]["department"], out[3]["salary"]) == ("Night Shift", 40000.0)
    assert (out[9]["department"], out[9]["salary"], out[9]["score"]) == ("Loading Dock", 40000.0, 0.0)
    assert out[9]["tenure_years"] == 0 and 9.9 < out[0]["tenure_years"] < 10.1
