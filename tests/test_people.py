"""Reporting lines, source reconciliation, payroll and erasure on rows built here."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.hierarchy import span_of_control
from strata.operators.history import join_as_of
from strata.plans import erasure, workforce

UTC = dt.timezone.utc


@pytest.fixture()
def run_dir(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _span(spark, boss, counted, run_dir):
    lines = spark.createDataFrame(list(boss.items()), "member long, manager long")
    people = spark.createDataFrame([(p,) for p in counted], "member long")
    return {r.manager: tuple(r)[1:] for r in span_of_control(lines, people, run_dir).collect()}


def _walk(boss, counted):
    """Climb from every counted person until the line ends or repeats."""
    found = {}
    for person in counted:
        seen, at, steps = {person}, boss.get(person), 1
        while at is not None and at not in seen:
            found.setdefault(at, []).append(steps)
            seen.add(at)
            at, steps = boss.get(at), steps + 1
    return {m: (m in counted, steps.count(1), len(steps), max(steps)) for m, steps in found.items()}


def test_small_circle_with_people_hanging_from_it(spark, run_dir):
    """1 -> 2 -> 3 -> 1, with 4 below 2 and 5 below 4; 3 and 6 have left; 7 reports to nobody."""
    boss = {1: 2, 2: 3, 3: 1, 4: 2, 5: 4, 6: 5, 7: None, 8: 8}
    assert _span(spark, boss, {1, 2, 4, 5, 7, 8}, run_dir) == {
        1: (True, 0, 3, 4), 2: (True, 2, 3, 2), 3: (False, 1, 4, 3), 4: (True, 1, 1, 1)
    }


@pytest.mark.parametrize("seed", range(3))
def test_span_of_control_matches_climbing(spark, run_dir, seed):
    """Random lines with circles of several lengths, a line of 100 levels, unknown managers and a hub."""
    rng = random.Random(seed)
    boss = {p: rng.choice([None, p, 999, *range(60), 7, 7, 7, 7]) for p in range(60)}
    boss |= {p: p + 1 for p in range(100, 200)} | {300 + k: 300 + (k + 1) % 9 for k in range(9)} | {400: 303, 401: 400, 500: 501, 501: 500}
    counted = {p for p in boss if rng.random() < 0.7}
    assert _span(spark, boss, counted, run_dir) == _walk({p: m for p, m in boss.items() if m != p}, counted)


def test_span_of_control_without_lines(spark, run_dir):
    assert _span(spark, {1: None}, {1, 2}, run_dir) == {}


def test_records_meet_the_version_of_their_own_instant(spark):
    t = lambda d: dt.datetime(2024, 1, d, tzinfo=UTC)
    versions = spark.createDataFrame([(1, t(2), "a"), (1, t(5), "b"), (1, t(5), "c"), (1, t(5), "c"), (1, t(9), None), (2, t(3), "x")], "k long, since timestamp, v string")
    records = spark.createDataFrame([(1, t(1), "before"), (1, t(2), "at"), (1, t(8), "tied"), (1, t(20), "last"), (3, t(4), "unknown"), (1, t(8), "tied")], "k long, at timestamp, name string")
    found = [(r["name"], None if r.as_of is None else sorted(str(v.v) for v in r.as_of)) for r in join_as_of(records, versions, "k", "at", "since").collect()]
    assert sorted(found, key=str) == sorted([("before", None), ("at", ["a"]), ("tied", ["b", "c"]), ("tied", ["b", "c"]), ("last", ["None"]), ("unknown", None)], key=str)


EMPLOYEE = "employee_id long, name string, email string, salary double, is_active boolean, updated_at timestamp"


def test_payroll_counts_days_and_keeps_the_last_valid_salary(spark):
    t = lambda *a: dt.datetime(*a, tzinfo=UTC)
    rows = [
        (1, 1200.0, True, t(2023, 12, 5)), (1, 2400.0, True, t(2024, 2, 15, 23)), (1, None, True, t(2024, 2, 15, 23, 30)), (1, float("nan"), True, t(2024, 3, 1)),
        (1, None, False, t(2024, 3, 11)), (1, None, True, t(2024, 3, 21, 1)), (1, 3600.0, False, t(2024, 4, 1)), (2, 0.0, True, t(2024, 1, 1)), (2, 1200.0, None, t(2024, 3, 31)),
    ]
    hr = spark.createDataFrame([(i, "n", "e", s, a, u) for i, s, a, u in rows] * 2, EMPLOYEE)
    spans = workforce.employed_spans(hr, dt.date(2024, 1, 1), dt.date(2024, 5, 1))
    paid = {(r.employee_id, r.month.month): (r.paid_days, r.gross_pay) for r in workforce.monthly_payroll(spans).collect()}
    assert paid == {
        (1, 1): (31, 100.0), (1, 2): (29, pytest.approx(14 / 29 * 100 + 15 / 29 * 200)), (1, 3): (21, pytest.approx(21 / 31 * 200)),
        (2, 3): (1, pytest.approx(100 / 31)), (2, 4): (30, 100.0),
    }
    assert [(r.employee_id, str(r.start), str(r.stop)) for r in spans.where("salary is null").collect()] == [(2, "2024-01-01", "2024-03-31")]


def _tables(spark):
    """Invented people: 1 left in 2020, 2 left and came back, 3 left too late, 4 never said."""
    t = lambda y: dt.datetime(y, 1, 1, tzinfo=UTC)
    hr = spark.createDataFrame(
        [(1, "Ana", "Ana.B@x.example", 1.0, True, t(2019)), (1, "Ana", " ana at old.example", 1.0, False, t(2020)), (2, "Bo", "bo@x.example", 1.0, False, t(2020)), (2, "Bo", "bo@x.example", 1.0, True, t(2021)), (3, "Cy", "cy@x.example", 1.0, False, t(2023)), (4, "Di", None, 1.0, None, t(2019))],
        EMPLOYEE,
    )
    comments = ["about her", "ask ANA.b@X.example, bo@x.example or ana@old.example.", "ana.b@x.example.org and diana.b@x.example stay", None, "", "ana@home.example"]
    reviews = spark.createDataFrame([(k, 1 if k == 0 else 2, c) for k, c in enumerate(comments)], "review_id long, employee_id long, comments string")
    ana = {"employeeId": 1, "fullName": "Ana", "contact": {"email": "ana@home.example"}, "salary": 10.50, "new": {"deep": [1, None]}}
    bo = {"employeeId": 2, "fullName": "Bo", "contact": {"email": "bo@x.example"}, "odd": "é"}
    pages = [(200, json.dumps({"page": 1, "more": [1], "data": [ana, bo]})), (200, json.dumps({"data": [bo]})), (200, '{"data": [{"fullName": "An'), (500, "Ana is down"), (204, None), (200, '{"data": 5}')]
    responses = spark.createDataFrame([(k, s, b) for k, (s, b) in enumerate(pages)], "response_id long, status_code int, body string")
    return hr, reviews, responses


def test_erasure_removes_the_leaver_and_nothing_else(spark):
    hr, reviews, responses = _tables(spark)
    before = dt.datetime(2023, 1, 1, tzinfo=UTC)
    erased = erasure.erase_people(hr, reviews, responses, before)
    rows = erased["hr_employees"].collect()
    assert sorted((r.employee_id, r.name or "-") for r in rows) == [(1, "-"), (1, "-"), (2, "Bo"), (2, "Bo"), (3, "Cy"), (4, "Di")]
    assert all(r.email is None for r in rows if r.employee_id == 1)
    comments = {r.review_id: r.comments for r in erased["performance_reviews"].collect()}
    assert comments == {0: None, 1: "ask [ERASED], bo@x.example or [ERASED].", 2: "ana.b@x.example.org and diana.b@x.example stay", 3: None, 4: "", 5: "[ERASED]"}
    bodies = {r.response_id: r.body for r in erased["api_responses"].collect()}
    given = {r.response_id: r.body for r in responses.collect()}
    first = json.loads(given[0])
    del first["data"][0]["fullName"], first["data"][0]["contact"]
    assert json.loads(bodies[0]) == first
    assert bodies[2] is None and {k: bodies[k] for k in (1, 3, 4, 5)} == {k: given[k] for k in (1, 3, 4, 5)}
    again = erasure.erase_people(*[df.drop("_changed") for df in erased.values()], before)
    assert [df.where("_changed").count() for df in erased.values()] == [2, 3, 2]
    assert [df.where("_changed").count() for df in again.values()] == [0, 0, 0]


def test_monthly_rows_are_made_after_the_last_shuffle(spark):
    spans = spark.createDataFrame([(1, dt.date(2020, 11, 16), dt.date(2021, 2, 1), 1200.0), (1, dt.date(2021, 2, 1), dt.date(2021, 2, 15), 2400.0), (2, dt.date(2021, 1, 1), dt.date(2021, 1, 2), None)], "employee_id long, start date, stop date, salary double")
    pay = workforce.monthly_payroll(spans)
    plan = pay._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange") and plan.count("Exchange") == 1
    assert [(str(r.month), r.paid_days, round(r.gross_pay, 6)) for r in pay.orderBy("month").collect()] == [("2020-11-01", 15, 50.0), ("2020-12-01", 31, 100.0), ("2021-01-01", 31, 100.0), ("2021-02-01", 14, 100.0)]
