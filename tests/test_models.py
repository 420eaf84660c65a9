"""The promotion model learns from the past only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import jobs, models

CUT = dt.datetime(2023, 6, 30)


def _history(spark, employees=400):
    """Made-up pay records: those with good reviews before the cut-off get a 20% raise after it, the others 2%."""
    day = dt.datetime
    hr, reviews = [], []
    for k in range(employees):
        good = k % 7 < 3
        pay = 1000.0 + 13 * (k % 50)
        hr.append((k, k % 3, pay, 3.0, day(2022, 1, 1), day(2022, 1, 2), "a"))
        hr.append((k, k % 3, pay * (1.2 if good else 1.02), 3.0, day(2024, 1, 1), day(2024, 1, 2), "b"))
        reviews.append((k, dt.date(2023, 1, 1), 4.5 if good else 2.0 + k % 2))
        reviews.append((k, dt.date(2024, 2, 1), 1.0))
    columns = "employee_id long, department_id int, salary double, score double, updated_at timestamp, landed_at timestamp, landed_file string"
    trainings = spark.createDataFrame([(0, None, 5.0), (0, dt.date(2023, 2, 1), 2.0)], "employee_id long, completion_date date, hours double")
    return spark.createDataFrame(hr, columns), spark.createDataFrame(reviews, "employee_id long, review_date date, score double"), trainings


def test_features_end_at_the_cut_off_and_labels_follow_it(spark):
    rows = {r["employee_id"]: r for r in models.promotion_training_rows(*_history(spark, 8), CUT).collect()}
    assert len(rows) == 8
    assert {k for k, r in rows.items() if r["promoted"]} == {0, 1, 2, 7}
    first = rows[0]
    assert (first["salary"], first["first_salary"], first["versions"], first["earlier_raises"]) == (1000.0, 1000.0, 1, 0)
    assert (first["review_count"], first["avg_review_score"]) == (1, 4.5)
    assert (first["completed_trainings"], first["training_hours"]) == (1, 2.0)


def test_held_out_employees_are_told_apart(spark, tmp_path):
    past = models.promotion_training_rows(*_history(spark), CUT)
    ready = models.promotion_readiness(past, past.drop("promoted"), str(tmp_path / "model"))
    held_out = ready.where("employee_id % 5 = 0").join(past.select("employee_id", "promoted"), "employee_id")
    lowest = held_out.where("promoted").agg(F.min("readiness")).first()[0]
    highest = held_out.where("not promoted").agg(F.max("readiness")).first()[0]
    assert lowest > highest


def test_every_employee_is_scored(spark, data_root):
    for folder in ("sf0.001", "odd"):
        scored = jobs.promotion_readiness_model(spark, f"{data_root}/{folder}")
        employees = spark.read.parquet(f"{data_root}/{folder}/hr_employees.parquet").select("employee_id").distinct()
        assert scored.count() == scored.select("employee_id").distinct().count() == employees.count()
        assert scored.where("readiness is null or readiness not between 0 and 1").isEmpty()
