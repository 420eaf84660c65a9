"""Workforce analytics over the employee version history.

Every job first reduces the history per employee with partial aggregates (the
current record, the first hire date, distinct versions), so copies and
redeliveries never reach a per-employee window, and only then expands or joins.
Calendars are built from month indexes, never by crossing employees with months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.stats import linear_quantiles, null_safe_join
from strata.functions.text import match_key, normalize_course
from strata.functions.values import (
    exact_avg,
    is_missing,
    month_index,
    present,
    ratio,
    round_to,
    salary_band,
    tenure_years,
    utc_date,
)
from strata.operators.history import DELIVERY_COLUMNS, current_with_hire_date, join_as_of, latest_per_key
from strata.operators.layout import files_for
from strata.operators.metrics import percent

FIRST_YEAR = 2019
LAST_YEAR = 2024
N_MONTHS = (LAST_YEAR - FIRST_YEAR + 1) * 12


def _month_start(idx: Column, first_year: int = FIRST_YEAR) -> Column:
    return F.add_months(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), idx.cast("int"))


def _clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _calendar(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """Month indexes start..stop-1 as ``m``."""
    return spark.range(start, stop).select(F.col("id").cast("int").alias("m"))


def active_current(hr: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the current records whose is_active is true."""
    return latest_per_key(hr, columns=["is_active", *columns]).where(F.col("is_active"))


def retention_turnover(spark: SparkSession, hr: DataFrame, first_year: int = FIRST_YEAR, months: int = N_MONTHS) -> DataFrame:
    """Monthly hires, exits, start and end headcount and turnover for the whole workforce.

    Each employee becomes at most three month events (hire, exit, and the month it
    stops counting: the later of hire and exit); month totals are cumulated over a
    calendar of ``months`` rows, with everything before the window in bucket -1.
    """
    emp = current_with_hire_date(hr, columns=["termination_date"]).where(F.col("first_hire_date").isNotNull())
    hire, exit_ = F.col("first_hire_date"), F.col("termination_date")
    events = emp.select(
        F.explode(
            F.array(
                F.struct(_clamp(month_index(hire, first_year), -1, months).alias("m"), F.lit(1).alias("h"), F.lit(0).alias("x"), F.lit(0).alias("g")),
                F.struct(
                    F.when(exit_.isNotNull(), _clamp(month_index(exit_, first_year), -1, months)).alias("m"),
                    F.lit(0).alias("h"), F.lit(1).alias("x"), F.lit(0).alias("g"),
                ),
                F.struct(
                    F.when(exit_.isNotNull(), _clamp(month_index(F.greatest(hire, exit_), first_year), -1, months)).alias("m"),
                    F.lit(0).alias("h"), F.lit(0).alias("x"), F.lit(1).alias("g"),
                ),
            )
        ).alias("e")
    ).select("e.*").where(F.col("m").isNotNull())
    per_month = events.groupBy("m").agg(F.sum("h").alias("h"), F.sum("x").alias("x"), F.sum("g").alias("g"))
    cal = _calendar(spark, -1, months + 1).join(per_month, "m", "left").na.fill(0, ["h", "x", "g"])
    upto = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    cum = cal.select(
        "m",
        F.col("h").cast("bigint").alias("hires"),
        F.col("x").cast("bigint").alias("exits"),
        (F.coalesce(F.sum("h").over(before), F.lit(0)) - F.coalesce(F.sum("g").over(before), F.lit(0))).cast("bigint").alias("headcount_start"),
        (F.sum("h").over(upto) - F.sum("g").over(upto)).cast("bigint").alias("headcount_end"),
    )
    return cum.where((F.col("m") >= 0) & (F.col("m") < months)).select(
        _month_start(F.col("m"), first_year).alias("month"),
        "hires",
        "exits",
        "headcount_start",
        "headcount_end",
        ratio(F.col("exits"), F.col("headcount_start")).alias("turnover_rate"),
    )


def headcount_forecast(
    hr: DataFrame, first_year: int = FIRST_YEAR, months: int = N_MONTHS, horizon: int = 12
) -> DataFrame:
    """Straight-line forecast of month-end headcount per department.

    The least-squares line through (month index, month-end headcount) needs only
    the sums of y and x*y per department; each employee adds to them in closed
    form for the run of months it is counted, so no department-by-month grid is
    built.
    """
    emp = current_with_hire_date(hr, columns=["department_id", "termination_date"]).where(
        F.col("first_hire_date").isNotNull() & F.col("department_id").isNotNull()
    )
    a = _clamp(month_index("first_hire_date", first_year), 0, months)
    b = F.when(
        F.col("termination_date").isNotNull(),
        _clamp(month_index("termination_date", first_year), 0, months),
    ).otherwise(F.lit(months))
    span = F.greatest(b - a, F.lit(0))
    contrib = emp.select(
        "department_id",
        span.cast("double").alias("sy"),
        F.when(b > a, (a + b - 1) * (b - a) / 2.0).otherwise(F.lit(0.0)).alias("sxy"),
    )
    sums = contrib.groupBy("department_id").agg(F.sum("sy").alias("sy"), F.sum("sxy").alias("sxy"))
    n = float(months)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    fit = sums.select("department_id", slope.alias("slope"), F.col("sy"))
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.lit(sx)) / F.lit(n))
    ahead = fit.select(
        "department_id", "slope", "intercept", F.explode(F.sequence(F.lit(months), F.lit(months + horizon - 1))).alias("x")
    )
    return ahead.select(
        "department_id",
        _month_start(F.col("x"), first_year).alias("month"),
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"),
        "slope",
        "intercept",
    )


def salary_equity(hr: DataFrame) -> DataFrame:
    """Hire-year cohort median pay against the department median, and the p90/p10 spread.

    Medians and percentiles are exact with linear interpolation (value-range
    buckets keep a large department parallel).
    """
    emp = current_with_hire_date(hr, columns=["is_active", "department_id", "salary"])
    pop = emp.where(
        F.col("is_active")
        & F.col("department_id").isNotNull()
        & ~is_missing("salary")
        & (F.col("salary") > 0)
        & F.col("first_hire_date").isNotNull()
    ).select("department_id", F.year("first_hire_date").alias("hire_year"), "salary")
    cohort = linear_quantiles(pop, "salary", ["department_id", "hire_year"], {"cohort_median": 0.5})
    dept = linear_quantiles(pop, "salary", ["department_id"], {"department_median": 0.5, "p90": 0.9, "p10": 0.1}).drop("_rows")
    joined = null_safe_join(cohort, dept, ["department_id"], "left")
    return joined.select(
        "department_id",
        "hire_year",
        F.col("_rows").alias("employees"),
        "cohort_median",
        "department_median",
        ratio(F.col("cohort_median"), F.col("department_median")).alias("equity_ratio"),
        ratio(F.col("p90"), F.col("p10")).alias("p90_p10_ratio"),
    )


def _review_summary(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(present("score")).alias("avg_review_score"),
        F.max("review_date").alias("last_review_date"),
    )


def _training_summary(trainings: DataFrame) -> DataFrame:
    return trainings.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("training_count"),
        F.sum("hours").alias("training_hours"),
        F.count("completion_date").alias("completed_trainings"),
    )


def attrition_features(
    hr: DataFrame, reviews: DataFrame, trainings: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """One row per employee: current pay and department, tenure, versions, reviews, training, label.

    Each child table is aggregated to one row per employee before the left joins,
    so rows never multiply.
    """
    emp = current_with_hire_date(hr)
    record = [c for c in hr.columns if c not in DELIVERY_COLUMNS]
    versions = hr.select(*record).distinct().groupBy("employee_id").agg(F.count(F.lit(1)).alias("versions"))
    end = F.coalesce(F.col("termination_date"), F.lit(as_of))
    base = emp.select(
        "employee_id",
        "department_id",
        present("salary").alias("salary"),
        tenure_years(F.col("first_hire_date"), end).alias("tenure_years"),
        F.coalesce(~F.col("is_active"), F.lit(False)).alias("left_company"),
    )
    out = (
        base.join(versions, "employee_id", "left")
        .join(_review_summary(reviews).drop("last_review_date"), "employee_id", "left")
        .join(_training_summary(trainings).select("employee_id", "training_hours"), "employee_id", "left")
    )
    return out.select(
        "employee_id",
        "department_id",
        "salary",
        "tenure_years",
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "avg_review_score",
        "training_hours",
        "left_company",
    )


def employee_profile(hr: DataFrame, departments: DataFrame, reviews: DataFrame, trainings: DataFrame) -> DataFrame:
    """Denormalized gold: current record, department name, review and training summaries."""
    cur = latest_per_key(hr)
    names = departments.groupBy("department_id").agg(F.min("name").alias("department_name"))
    out = (
        null_safe_join(cur, names, ["department_id"], "left")
        .join(_review_summary(reviews), "employee_id", "left")
        .join(_training_summary(trainings), "employee_id", "left")
    )
    return out.select(
        "employee_id", "name", "email", "department_id", "department_name", "salary", "hire_date", "score",
        "is_active", "termination_date", "updated_at",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "avg_review_score", "last_review_date",
        F.coalesce("training_count", F.lit(0)).cast("bigint").alias("training_count"),
        "training_hours",
        F.coalesce("completed_trainings", F.lit(0)).cast("bigint").alias("completed_trainings"),
    )


def monthly_headcount(hr: DataFrame, first_year: int = FIRST_YEAR, months: int = N_MONTHS) -> DataFrame:
    """Month-end headcount per department from the version history.

    The state at a month end is the version with the greatest change time up to
    it. A version therefore covers the month-ends from its change month to the
    month before the next version's. Each covered run adds +1 at its first month
    and -1 after its last; the per-(department, month) sums are cumulated over a
    ``months``-row calendar of each department, so no employee is expanded month
    by month.
    """
    tied = hr.groupBy("employee_id", "updated_at").agg(
        F.max(F.struct("landed_at", "landed_file", "department_id", "is_active")).alias("v")
    )
    w = Window.partitionBy("employee_id").orderBy("updated_at")
    versions = tied.select(
        F.col("v.department_id").alias("department_id"),
        F.coalesce(F.col("v.is_active"), F.lit(True)).alias("employed"),
        month_index(utc_date("updated_at"), first_year).alias("m0"),
        F.lead(month_index(utc_date("updated_at"), first_year)).over(w).alias("m1"),
    )
    start = F.greatest(F.col("m0"), F.lit(0))
    stop = F.least(F.coalesce(F.col("m1"), F.lit(months)), F.lit(months))
    steps = versions.where(F.col("employed") & (stop > start)).select(
        "department_id",
        F.explode(
            F.array(
                F.struct(start.alias("m"), F.lit(1).alias("d")),
                F.struct(stop.alias("m"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).select("department_id", "e.m", "e.d").where(F.col("m") < months)
    deltas = steps.groupBy("department_id", "m").agg(F.sum("d").alias("d"))
    calendar = deltas.select("department_id").distinct().select(
        "department_id", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("m")
    )
    filled = null_safe_join(calendar, deltas, ["department_id", "m"], "left")
    running = Window.partitionBy("department_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    heads = filled.select(
        "department_id", "m", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("bigint").alias("headcount")
    )
    return heads.where(F.col("headcount") > 0).select(
        "department_id", _month_start(F.col("m"), first_year).alias("month"), "headcount"
    )


def turnover_by_department(hr: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Yearly exits, mean month-end headcount and turnover rate per department."""
    heads = monthly_headcount(hr, first_year, (last_year - first_year + 1) * 12)
    per_year = heads.groupBy("department_id", F.year("month").alias("year")).agg(
        (F.sum("headcount") / F.lit(12.0)).alias("avg_headcount")
    )
    first_exit = hr.where(F.col("is_active") == F.lit(False)).groupBy("employee_id").agg(
        F.min(F.struct("updated_at", "landed_at", "landed_file", "department_id")).alias("x")
    )
    exits = (
        first_exit.select(F.col("x.department_id").alias("department_id"), F.year(utc_date("x.updated_at")).alias("year"))
        .where(F.col("year").between(first_year, last_year))
        .groupBy("department_id", "year")
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    both = null_safe_join(exits, per_year, ["department_id", "year"], "full")
    both = both.select(
        "department_id",
        F.col("year").cast("int").alias("year"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        F.coalesce("avg_headcount", F.lit(0.0)).alias("avg_headcount"),
    )
    return both.where((F.col("exits") > 0) | (F.col("avg_headcount") > 0)).withColumn(
        "turnover_rate", ratio(F.col("exits"), F.col("avg_headcount"))
    )


def payroll_vs_budget(hr: DataFrame, budget_lines: DataFrame, fiscal_year: int = 2024, category: str = "payroll") -> DataFrame:
    """Current annual payroll of active staff against the year's payroll budget, per department."""
    cur = latest_per_key(hr, columns=["is_active", "department_id", "salary"]).where(
        F.col("is_active") & F.col("department_id").isNotNull() & ~is_missing("salary") & (F.col("salary") > 0)
    )
    pay = cur.groupBy("department_id").agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("payroll"))
    budget = (
        budget_lines.distinct()
        .where((F.col("fiscal_year") == fiscal_year) & (F.col("category") == category))
        .groupBy("department_id")
        .agg(F.sum("amount").alias("budget"))
    )
    both = null_safe_join(pay, budget, ["department_id"], "full")
    return both.select(
        "department_id", "employees", "payroll", "budget", ratio(F.col("payroll"), F.col("budget")).alias("utilization")
    )


def band_mix(hr: DataFrame) -> DataFrame:
    """Active employees per department and salary band, with each band's share."""
    banded = active_current(hr, "department_id", "salary").select("department_id", salary_band("salary").alias("salary_band"))
    counts = banded.groupBy("department_id", "salary_band").agg(F.count(F.lit(1)).alias("employees"))
    dept_total = F.sum("employees").over(Window.partitionBy("department_id"))
    return counts.withColumn("share_pct", percent(F.col("employees"), dept_total, 1))


def review_score_trend(reviews: DataFrame, hr: DataFrame) -> DataFrame:
    """Yearly valid reviews, mean score and high-performer share per department."""
    dept = latest_per_key(hr, columns=["department_id"]).select("employee_id", "department_id")
    valid = reviews.where(
        F.col("employee_id").isNotNull() & F.col("review_date").isNotNull() & F.col("score").between(0.0, 5.0)
    )
    joined = valid.join(dept, "employee_id", "inner")
    agg = joined.groupBy("department_id", F.year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        round_to(exact_avg("score"), 2).alias("avg_score"),
        F.count_if(F.col("score") >= 4.0).alias("_high"),
    )
    return agg.select(
        "department_id", "year", "reviews", "avg_score", percent(F.col("_high"), F.col("reviews"), 1).alias("high_share_pct")
    )


def training_coverage(hr: DataFrame, trainings: DataFrame, year: int = 2024) -> DataFrame:
    """Share of each department's active employees with a training completed in ``year``."""
    in_year = F.col("completion_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    trained = (
        trainings.where(in_year)
        .where(F.col("employee_id").isNotNull())
        .select("employee_id")
        .distinct()
        .withColumn("_trained", F.lit(True))
    )
    act = active_current(hr, "department_id").select("employee_id", "department_id").join(trained, "employee_id", "left")
    agg = act.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("active_employees"), F.count_if(F.col("_trained").isNotNull()).alias("trained")
    )
    return agg.withColumn("coverage_pct", percent(F.col("trained"), F.col("active_employees"), 1))


def latest_review_per_employee(reviews: DataFrame) -> DataFrame:
    """Each employee's most recent review (null dates earliest, ties by review id) and review count."""
    agg = reviews.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.max(F.struct(F.col("review_date").isNotNull().alias("_dated"), "review_date", "review_id", "score")).alias("r"),
        F.count(F.lit(1)).alias("review_count"),
    )
    return agg.select("employee_id", "r.review_id", "r.review_date", "r.score", "review_count")


def training_summary_per_employee(trainings: DataFrame) -> DataFrame:
    """Per employee: trainings, completed ones, total hours and distinct normalized courses."""
    return trainings.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("trainings"),
        F.count("completion_date").alias("completed"),
        F.sum("hours").alias("total_hours"),
        F.count_distinct(normalize_course("course_name")).alias("courses"),
    )


def resolve_department_labels(hr: DataFrame, departments: DataFrame) -> DataFrame:
    """Map typed labels to department ids by name; count rows whose id contradicts the label."""
    names = departments.groupBy(match_key("name").alias("_k")).agg(F.min("department_id").alias("resolved_id"))
    pairs = hr.groupBy("department", "department_id").agg(F.count(F.lit(1)).alias("_n"))
    matched = pairs.withColumn("_k", match_key("department")).join(names, "_k", "left")
    contradicts = F.col("department_id").isNotNull() & F.col("resolved_id").isNotNull() & (F.col("department_id") != F.col("resolved_id"))
    return matched.groupBy("department").agg(
        F.max("resolved_id").alias("resolved_id"),
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(contradicts, F.col("_n"))), F.lit(0)).cast("bigint").alias("mismatched"),
    )


def salary_quantiles_approx(hr: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p10, p50 and p90 of active current salaries per department (rank error 1/accuracy)."""
    pop = active_current(hr, "department_id", "salary").where(~is_missing("salary"))
    agg = pop.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.percentile_approx("salary", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "department_id", "employees", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def distinct_employees(hr: DataFrame) -> DataFrame:
    """Rows and distinct employees per department, exactly.

    Distinct pairs are found first and counted afterwards, both with a partial step before the shuffle, so a department
    with most of the rows is spread over all tasks and one scan is enough.
    """
    pairs = hr.groupBy("department_id", "employee_id").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("department_id").agg(F.sum("rows").alias("rows"), F.count("employee_id").alias("employees"))


def duplicate_reduction(hr: DataFrame) -> DataFrame:
    """How much deduplication removes: rows, distinct rows, distinct records and the two shares.

    Copies collapse in a first partial aggregate over all columns; records (rows
    without delivery columns) in a second over the distinct rows.
    """
    record = [c for c in hr.columns if c not in DELIVERY_COLUMNS]
    rows = hr.groupBy(*hr.columns).agg(F.count(F.lit(1)).alias("_copies"))
    recs = rows.groupBy(*record).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    tot = recs.agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_records")
    )
    return tot.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        percent(F.col("rows") - F.col("distinct_rows"), F.col("rows"), 2).alias("exact_copy_pct"),
        percent(F.col("rows") - F.col("distinct_records"), F.col("rows"), 2).alias("reduction_pct"),
    )


def budget_summary(budget_lines: DataFrame, currency_codes: dict[str, str]) -> DataFrame:
    """Budget per department, fiscal year and category over distinct lines.

    Exact copies of a line count once; currency labels are mapped to codes (an
    unknown label is kept trimmed and upper-cased); negative adjustments are
    counted and summed apart.
    """
    mapping = F.create_map(*[x for kv in currency_codes.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    label = F.trim(F.col("currency"))
    lines = budget_lines.distinct().withColumn(
        "currency", F.coalesce(F.element_at(mapping, label), F.upper(label))
    )
    return lines.groupBy("department_id", "fiscal_year", "category", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount") < 0).alias("adjustments"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0.0)).alias("adjustment_amount"),
    )


def reviewer_load(reviews: DataFrame, hr: DataFrame) -> DataFrame:
    """Per non-null reviewer: reviews, distinct reviewees, mean score given, self-reviews, unknown reviewees.

    Valid scores lie in 0..5; the known employees are the distinct ids of the
    extract, joined as a key set.
    """
    known = hr.select(F.col("employee_id").alias("_known")).distinct()
    r = reviews.where(F.col("reviewer_id").isNotNull()).join(known, F.col("employee_id") == F.col("_known"), "left")
    valid = F.when(F.col("score").between(0.0, 5.0), F.col("score"))
    return r.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("employee_id").alias("reviewees"),
        round_to(exact_avg(valid), 2).alias("avg_score_given"),
        F.count_if(F.col("employee_id") == F.col("reviewer_id")).alias("self_reviews"),
        F.count_if(F.col("employee_id").isNotNull() & F.col("_known").isNull()).alias("unknown_reviewees"),
    )


def budget_forecast(budget_lines: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Next year's budget per department and category from a straight-line trend.

    Distinct lines are summed per (department, category, fiscal year) in the
    window; years without lines count as zero. The least-squares line through
    the yearly totals needs only per-group sums, so the fit is one aggregate.
    """
    years = last_year - first_year + 1
    per_year = (
        budget_lines.distinct()
        .where(F.col("fiscal_year").between(first_year, last_year))
        .groupBy("department_id", "category", "fiscal_year")
        .agg(F.sum("amount").alias("amount"))
    )
    x = (F.col("fiscal_year") - F.lit(first_year)).cast("double")
    sums = per_year.groupBy("department_id", "category").agg(
        F.sum("amount").alias("sy"), F.sum(x * F.col("amount")).alias("sxy")
    )
    n = float(years)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    fit = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.lit(sx)) / F.lit(n))
    return fit.select(
        "department_id",
        "category",
        F.lit(last_year + 1).alias("fiscal_year"),
        (F.col("intercept") + F.col("slope") * F.lit(n)).alias("forecast"),
        "slope",
        "intercept",
    )


def _matches(value: Column, held: Column) -> Column:
    """Whether one of the ``held`` values equals ``value``; null when there is nothing to compare."""
    held = F.filter(held, lambda v: v.isNotNull())
    return F.when(value.isNotNull() & (F.size(held) > 0), F.array_contains(held, value))


def reconcile_sources(hr: DataFrame, api_employees: DataFrame) -> DataFrame:
    """One row per employee of either source: where they occur, and whether the API agrees with the extract of its time.

    ``api_employees`` has ``employee_id, fetched_at, response_id, position, email, department_id, salary``; an employee's
    latest object counts. It is compared with the extract's versions at ``fetched_at``; of several with the same change
    time, one that agrees is enough. Missing values, NaN included, compare as null.
    """
    mail = lambda c: F.lower(F.trim(c))
    newest = api_employees.groupBy("employee_id").agg(F.max(F.struct("fetched_at", "response_id", "position", mail("email").alias("email"), F.col("department_id").cast("long").alias("department_id"), present("salary").alias("salary"))).alias("api"))
    versions = hr.select("employee_id", "updated_at", mail("email").alias("held_email"), F.col("department_id").cast("long").alias("held_department"), present("salary").alias("held_salary"))
    compared = join_as_of(newest.select("employee_id", "api.*"), versions, "employee_id", "fetched_at", "updated_at").select(
        "employee_id",
        F.lit(True).alias("in_api"),
        _matches(F.col("email"), F.col("as_of.held_email")).alias("email_match"),
        _matches(F.col("department_id"), F.col("as_of.held_department")).alias("department_match"),
        _matches(F.col("salary"), F.col("as_of.held_salary")).alias("salary_match"),
    )
    known = hr.select("employee_id").distinct().withColumn("in_extract", F.lit(True))
    both = known.join(compared, "employee_id", "full")
    return both.select("employee_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_extract", "in_api")], "email_match", "department_match", "salary_match")


def employed_spans(hr: DataFrame, first_day: dt.date, end_day: dt.date) -> DataFrame:
    """Runs of days on which an employee was employed at one salary: ``employee_id, start, stop, salary``.

    A day counts as it stood at its end (UTC). ``stop`` is the day after the run. The salary is the latest valid one, so
    a version without a valid salary leaves the last in force; it is null before the first. Rows of one day collapse
    before the shuffle, and no row is made per day.
    """
    left, valid = F.coalesce(~F.col("is_active"), F.lit(False)), (F.col("salary") > 0) & ~F.isnan("salary")
    days = hr.groupBy("employee_id", utc_date("updated_at").alias("day")).agg(
        F.max(F.struct("updated_at", left.alias("left")))["left"].alias("left"),
        F.max(F.when(valid, F.struct("updated_at", "salary")))["salary"].alias("salary"),
    )
    w = Window.partitionBy("employee_id").orderBy("day")
    spans = days.select(
        "employee_id", F.greatest("day", F.lit(first_day)).alias("start"), F.least(F.lead("day").over(w), F.lit(end_day)).alias("stop"),
        "left", F.last("salary", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("salary"),
    )
    return spans.where("not left and start < stop").drop("left")


def monthly_payroll(spans: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """``employee_id, month, paid_days, gross_pay`` from :func:`employed_spans`: a twelfth of the annual salary for a full month.

    Spans are cut at the turn of the year and dealt out by year and employee before they become months, so the many
    monthly rows are never shuffled. Each task holds few months, sorted, ready to be written by month. ``spans`` is read
    more than once.
    """
    months = lambda start, stop: F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub(stop, 1), "month"), F.expr("interval 1 month"))
    paid = spans.where("salary is not null")
    rows = paid.agg(F.sum(F.months_between(F.trunc(F.date_sub("stop", 1), "month"), F.trunc("start", "month")) + 1)).first()[0]
    years = paid.withColumn("year", F.explode(F.sequence(F.year("start"), F.year(F.date_sub("stop", 1))))).select(
        "year", "employee_id", "salary", F.greatest("start", F.make_date("year", F.lit(1), F.lit(1))).alias("start"), F.least("stop", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))).alias("stop")
    )
    dealt = years.repartitionByRange(files_for(int(rows or 0), rows_per_task), "year", "employee_id").withColumn("month", F.explode(months("start", "stop")))
    next_month = F.add_months("month", 1)
    days = F.datediff(F.least("stop", next_month), F.greatest("start", "month"))
    pay = F.col("salary") / 12 * (days / F.datediff(next_month, "month"))
    paid_months = dealt.groupBy("year", "employee_id", "month").agg(F.sum(days).cast("int").alias("paid_days"), F.sum(pay).alias("gross_pay"))
    return paid_months.drop("year").sortWithinPartitions("month", "employee_id")
