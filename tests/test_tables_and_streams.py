"""Layout jobs, incremental loads, history and streams on rows built here."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from strata.operators.history import version_history
from strata.operators.layout import ClusteredTable, compact, file_ranges, zorder
from strata.plans import tables, workforce
from strata.streaming import jobs as streams

UTC = dt.timezone.utc


def _events(spark, n=400):
    rows = [
        (i % 37, 100 + (i * 7) % 13, dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i * 5), f"f{i // 50}", i * 1.5)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "employee_id bigint, department_id int, updated_at timestamp, landed_file string, salary double")


def test_compaction_caps_rows_per_file(spark, scratch):
    df = _events(spark).repartition(40)
    compact(df, f"{scratch}/out", max_rows_per_file=100)
    back = spark.read.parquet(f"{scratch}/out")
    sizes = [r["rows"] for r in file_ranges(back, ["employee_id"]).collect()]
    assert max(sizes) <= 100 and sum(sizes) == 400 and len(sizes) <= 8


def test_zorder_keeps_rows_and_narrows_files(spark, scratch):
    df = _events(spark, 2000)
    zorder(df, f"{scratch}/z", ["department_id", "updated_at"], files=8)
    back = spark.read.parquet(f"{scratch}/z")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    ranges = file_ranges(back, ["department_id", "updated_at"]).collect()
    dept = [r["max_department_id"] - r["min_department_id"] for r in ranges]
    time = [(r["max_updated_at"] - r["min_updated_at"]).total_seconds() for r in ranges]
    full_time = (max(r["max_updated_at"] for r in ranges) - min(r["min_updated_at"] for r in ranges)).total_seconds()
    assert sum(dept) / len(dept) < 0.5 * 12
    assert sum(time) / len(time) < 0.7 * full_time


def test_clustered_reads_open_only_files_that_can_match(spark, scratch):
    """Every other file is overwritten with text that is not Parquet, made up for this test; the rows still equal a full scan."""
    df = _events(spark, 2000).withColumn("department_id", F.when(F.col("employee_id") > 2, F.col("department_id")))
    zorder(df, f"{scratch}/z", ["department_id", "updated_at"], files=8)
    table = ClusteredTable(spark, f"{scratch}/z", f"{scratch}/index", ["department_id", "updated_at"], df.schema)
    table.build_index()
    week = (dt.datetime(2020, 3, 1, tzinfo=UTC), dt.datetime(2020, 3, 8, tzinfo=UTC))
    for ranges in ({"updated_at": week}, {"department_id": (104, 105), "updated_at": week}):
        rows, opened, skipped = table.read(**ranges)
        full = df.where(F.col("updated_at").between(*week) & (F.col("department_id").between(104, 105) if "department_id" in ranges else F.lit(True)))
        assert opened + skipped == 8 and skipped >= 2
        assert sorted(map(str, rows.collect())) == sorted(map(str, full.collect())) != []
    rows, expected = table.read(**ranges)[0], full.collect()
    index = spark.read.parquet(f"{scratch}/index")
    needed = {Path(r.file).name for r in rows.select(F.col("_metadata.file_path").alias("file")).distinct().collect()}
    held = {Path(r.file).name for r in index.where((F.col("max_updated_at") < week[0]) | (F.col("min_updated_at") > week[1])).collect()}
    assert held and not needed & held
    for name in held:
        Path(scratch, "z", name).write_text("not a table")
        Path(scratch, "z", f".{name}.crc").unlink(missing_ok=True)
    assert sorted(map(str, table.read(**ranges)[0].collect())) == sorted(map(str, expected))


def test_incremental_loader_skips_loaded_files(spark, scratch):
    df = _events(spark)
    for i, part in enumerate([df.where("employee_id < 20"), df.where("employee_id >= 20")]):
        part.write.parquet(f"{scratch}/landing/d{i}")
    loader = tables.IncrementalLoader(spark, f"{scratch}/bronze", f"{scratch}/ledger")
    schema = df.schema
    run = dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert loader.load(spark.read.schema(schema).parquet(f"{scratch}/landing/d0"), run) > 0
    assert loader.load(spark.read.schema(schema).parquet(f"{scratch}/landing/d0"), run) == 0
    loader.load(spark.read.schema(schema).parquet(f"{scratch}/landing/d1"), run)
    back = loader.read()
    assert back.count() == 400
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))


def test_landing_date_reload_replaces_only_that_date(spark, scratch):
    rows = [(1, "a", dt.datetime(2020, 1, 1, 23, tzinfo=UTC)), (2, "b", dt.datetime(2020, 1, 2, 1, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "employee_id bigint, landed_file string, landed_at timestamp")
    tables.load_by_landing_date(df, f"{scratch}/b")
    tables.load_by_landing_date(df.where("employee_id = 1"), f"{scratch}/b")
    audit = tables.landing_audit(spark.read.parquet(f"{scratch}/b")).orderBy("landing_date").collect()
    assert [(str(r["landing_date"]), r["rows"]) for r in audit] == [("2020-01-01", 1), ("2020-01-02", 1)]


def _history(spark):
    cols = "employee_id bigint, name string, department_id int, is_active boolean, termination_date date, hire_date string, salary double, updated_at timestamp, landed_file string, landed_at timestamp"

    def t(*a):
        return dt.datetime(*a, tzinfo=UTC)

    rows = [
        (1, "A", 10, True, None, "2019-01-10", 100.0, t(2019, 1, 10), "f1", t(2019, 1, 10, 5)),
        (1, "A", 10, True, None, "2019-01-10", 100.0, t(2019, 1, 10), "f2", t(2019, 1, 12)),
        (1, "A", 20, True, None, "2019-01-10", 120.0, t(2019, 3, 15), "f3", t(2019, 3, 15, 5)),
        (1, "A", 20, False, dt.date(2019, 6, 1), "2019-01-10", 120.0, t(2019, 6, 1), "f4", t(2019, 6, 1, 5)),
        (2, "B", 10, True, None, "2018-12-01", 90.0, t(2019, 2, 1), "f1", t(2019, 2, 1, 5)),
    ]
    return spark.createDataFrame(rows, cols)


def test_version_history_intervals(spark):
    hist = version_history(_history(spark)).orderBy("employee_id", "version_no").collect()
    assert [(r["employee_id"], r["version_no"], r["is_current"]) for r in hist] == [(1, 1, False), (1, 2, False), (1, 3, True), (2, 1, True)]
    assert hist[0]["valid_to"] == hist[1]["valid_from"]
    assert hist[0]["first_landed_at"] == dt.datetime(2019, 1, 10, 5)


def test_monthly_headcount_follows_transfers_and_exits(spark):
    heads = workforce.monthly_headcount(_history(spark), first_year=2019, months=7)
    got = {(r["department_id"], str(r["month"])): r["headcount"] for r in heads.collect()}
    assert got[(10, "2019-01-01")] == 1
    assert got[(10, "2019-02-01")] == 2
    assert got[(20, "2019-03-01")] == 1 and got[(10, "2019-03-01")] == 1
    assert (20, "2019-06-01") not in got


def test_forecast_matches_least_squares(spark):
    import numpy as np

    hist = _history(spark)
    fc = workforce.headcount_forecast(hist, first_year=2019, months=12, horizon=2).where("department_id = 20").first()
    # Employee 1 counts in department 20 from January (its hire month) until its June exit.
    y = np.array([1.0 if m < 5 else 0.0 for m in range(12)])
    slope, intercept = np.polyfit(np.arange(12), y, 1)
    assert abs(fc["slope"] - slope) < 1e-9 and abs(fc["intercept"] - intercept) < 1e-9


def test_stream_silver_restart_writes_each_record_once(spark, scratch):
    hist = _history(spark)
    landing = f"{scratch}/landing"
    hist.where(F.col("landed_at") < F.lit("2019-02-15").cast("timestamp")).write.parquet(landing, mode="append")
    depts = spark.createDataFrame([(10, "Ten", "m"), (20, "Twenty", "n")], "department_id int, name string, manager string")

    def run():
        streams.stream_silver(streams.landing_stream(spark, landing, hist.schema, 1), depts, f"{scratch}/silver", f"{scratch}/ck")

    run()
    hist.where(F.col("landed_at") >= F.lit("2019-02-15").cast("timestamp")).write.parquet(landing, mode="append")
    run()
    run()
    silver = streams.read_silver(spark, f"{scratch}/silver").collect()
    assert len(silver) == 4
    first = [r for r in silver if r["employee_id"] == 1 and r["department_id"] == 10][0]
    assert first["landed_at"] == dt.datetime(2019, 1, 10, 5)
    assert first["department_name"] == "Ten" and str(first["hire_date"]) == "2019-01-10"


def test_copy_that_arrives_months_later_is_dropped_without_state(spark, scratch):
    """Silver looks records up in its own table, by the month they changed; nothing is kept in the checkpoint for it."""
    hist = _history(spark)
    landing, silver = f"{scratch}/landing", f"{scratch}/silver"
    depts = spark.createDataFrame([(10, "Ten", "m"), (10, "Ten again", "m")], "department_id int, name string, manager string")

    def deliver(rows):
        rows.coalesce(1).write.parquet(landing, mode="append")
        streams.stream_silver(streams.landing_stream(spark, landing, hist.schema), depts, silver, f"{scratch}/ck")

    deliver(hist)
    rows = spark.read.parquet(silver).count()
    late = hist.withColumn("landed_at", F.col("landed_at") + F.expr("interval 120 days"))
    deliver(late)
    assert spark.read.parquet(silver).count() == rows
    deliver(hist.where("employee_id = 2").withColumn("landed_at", F.col("landed_at") - F.expr("interval 1 hour")))
    found = streams.read_silver(spark, silver)
    assert found.count() == 6
    assert {r.landed_at for r in found.where("employee_id = 2").collect()} == {dt.datetime(2019, 2, 1, 4)}
    assert not Path(scratch, "ck", "state").exists()


def test_department_metrics_are_right_after_every_batch(spark, scratch):
    """Three deliveries, one with a known employee, one with a new department; then the last batch is run again."""
    schema = "employee_id long, department_id int, salary double, score double"
    deliveries = [[(1, 10, 100.0, 4.0), (1, 10, 200.0, None), (2, 10, float("nan"), 3.0)], [(1, 10, 50.0, 5.0), (3, 20, None, None)], [(4, None, 9.0, 4.5), (2, 10, 1.0, 1.0)]]
    depts = spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (20, "Old twenty")], "department_id int, name string")
    landing, path, seen = f"{scratch}/landing", f"{scratch}/gold", []
    for rows in deliveries:
        seen += rows
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(landing, mode="append")
        streams.stream_workforce_metrics(streams.landing_stream(spark, landing, df.schema), depts, path, f"{scratch}/ck")
        found = {(r.department_id, r.department_name): (r.employee_rows, r.employees, r.min_salary, r.max_salary, r.high_performers) for r in streams.workforce_metrics(spark, path).collect()}
        expected = {}
        for dep, name in [(10, "Ten"), (20, "Twenty"), (20, "Old twenty"), (None, None)]:
            own = [r for r in seen if r[1] == dep]
            pay = [r[2] for r in own if r[2] is not None and r[2] == r[2]]
            if own:
                expected[dep, name] = (len(own), len({r[0] for r in own}), min(pay, default=None), max(pay, default=None), sum((r[3] or 0) >= 4 for r in own))
        assert found == expected
    last = spark.createDataFrame(deliveries[-1], schema)
    streams.add_to_metrics(last, depts, path, 2)
    assert streams.workforce_metrics(spark, path).agg(F.sum("employee_rows")).first()[0] == 8


def test_stream_bronze_restart_keeps_every_row_once(spark, scratch):
    hist = _history(spark)
    landing = f"{scratch}/landing"
    hist.where("employee_id = 2").write.parquet(landing, mode="append")

    def go():
        streams.stream_bronze(streams.landing_stream(spark, landing, hist.schema, 1), f"{scratch}/bronze", f"{scratch}/ck")

    go()
    hist.where("employee_id = 1").write.parquet(landing, mode="append")
    go()
    go()
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert bronze.count() == 5
    assert bronze.where(F.col("_source_file").startswith("file:")).count() == 5


def test_daily_changes_count_late_rows(spark, scratch):
    cols = "employee_id bigint, department_id int, updated_at timestamp, landed_at timestamp"
    t = dt.datetime
    on_time = [(1, 10, t(2020, 1, 1, 8, tzinfo=UTC), t(2020, 1, 1, 9, tzinfo=UTC)), (2, 10, t(2020, 1, 2, 8, tzinfo=UTC), t(2020, 1, 2, 9, tzinfo=UTC))]
    late = [(3, 10, t(2020, 1, 1, 20, tzinfo=UTC), t(2020, 4, 1, tzinfo=UTC)), (1, 10, t(2020, 1, 1, 9, tzinfo=UTC), t(2020, 4, 2, tzinfo=UTC))]
    schema = spark.createDataFrame([], cols).schema
    landing = f"{scratch}/landing"

    def run():
        streams.stream_daily_changes(streams.landing_stream(spark, landing, schema, 1), f"{scratch}/totals", f"{scratch}/ck")

    spark.createDataFrame(on_time, cols).write.parquet(landing, mode="append")
    run()
    spark.createDataFrame(late, cols).write.parquet(landing, mode="append")
    run()
    totals = streams.latest_totals(spark, f"{scratch}/totals", ["day", "department_id", "employee_id"])
    got = {str(r["day"]): (r["changes"], r["employees"]) for r in streams.daily_changes_from_totals(totals).collect()}
    assert got == {"2020-01-01": (3, 2), "2020-01-02": (1, 1)}


def test_compaction_file_count_is_minimal(spark, scratch):
    df = _events(spark, 1000).repartition(25)
    tasks = compact(df, f"{scratch}/c", max_rows_per_file=300)
    sizes = [r["rows"] for r in file_ranges(spark.read.parquet(f"{scratch}/c"), ["employee_id"]).collect()]
    assert tasks == 4 and max(sizes) <= 300 and len(sizes) <= 2 * tasks and sum(sizes) == 1000
