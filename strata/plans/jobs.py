"""Runnable jobs over a folder of landed tables, one function of ``(spark, data_dir)`` each.

``data_dir`` holds one Parquet file per table (``hr_employees``, ``departments``,
``budget_lines``, ``performance_reviews``, ``trainings``, ``api_responses``).
Jobs that write layers put them in a fresh run folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import json_value_double, json_value_text, plain_decimal_to_double, salary_band, text_to_double, utc_date
from strata.operators import cleaning, enrich, hierarchy, history, metrics, quality
from strata.operators.layout import ClusteredTable, files_for, zorder
from strata.plans import erasure, medallion, models, tables, workforce
from strata.plans.current_state import CurrentState
from strata.session import new_run_dir, run_timestamp
from strata.sources import api
from strata.sources.files import load_table, read_parquet, table_path
from strata.sources.layers import LayerStore

log = logging.getLogger(__name__)

EMPLOYEES = "hr_employees"
DEPARTMENTS = "departments"
REVIEWS = "performance_reviews"
TRAININGS = "trainings"
BUDGET = "budget_lines"
API = "api_responses"
ASSIGNMENTS = "job_assignments"

AS_OF_DATE = dt.date(2025, 1, 1)
ERASE_LEFT_BEFORE = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_AS_OF = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)

# The employee extract as the data dictionary declares it.
EXPECTED_EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("termination_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
REQUIRED_EMPLOYEE_COLUMNS = ("employee_id", "department", "salary", "hire_date", "is_active")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, EMPLOYEES)


def _store(spark: SparkSession, job: str) -> LayerStore:
    return LayerStore.under(new_run_dir(spark, job))


# --- the layered run -------------------------------------------------------------------------


def workforce_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee extract and departments in; bronze, silver and gold written; gold returned."""
    store = _store(spark, "medallion")
    medallion.run_medallion(spark, _employees(spark, data_dir), load_table(spark, data_dir, DEPARTMENTS), store, run_timestamp())
    return medallion.sorted_gold(spark, store)


def bronze_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract landed as bronze: normalized names plus lineage, every row kept."""
    store = _store(spark, "bronze")
    raw = _employees(spark, data_dir)
    counter = metrics.StageCounter()
    store.write(counter.track("extract", medallion.bronze_stage(raw, run_timestamp())), "bronze", "employees")
    log.info("bronze input rows: %d", counter.counts()["extract"])
    return store.read(spark, "bronze", "employees")


def silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows cleaned into silver (dedup, medians, N/A, dates, department, rank, mean)."""
    store = _store(spark, "silver")
    store.write(medallion.bronze_stage(_employees(spark, data_dir), run_timestamp()), "bronze", "employees")
    counter = metrics.StageCounter()
    bronze = counter.track("bronze", store.read(spark, "bronze", "employees"))

    def stage(df: DataFrame) -> DataFrame:
        store.write(df, "silver", "_employees_distinct")
        return store.read(spark, "silver", "_employees_distinct")

    silver = medallion.silver_stage(bronze, load_table(spark, data_dir, DEPARTMENTS), counter=counter, stage=stage)
    store.write(silver, "silver", "employees")
    counts = counter.counts()
    log.info("silver dedup: %d -> %d rows", counts["bronze"], counts["dedup"])
    return store.read(spark, "silver", "employees")


def gold_department_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver employees aggregated into per-department KPIs, written as gold."""
    return workforce_medallion_run(spark, data_dir)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each stage of the layered run, recorded while the layers are written."""
    store = _store(spark, "stages")
    result = medallion.run_medallion(
        spark, _employees(spark, data_dir), load_table(spark, data_dir, DEPARTMENTS), store, run_timestamp()
    )
    return medallion.stage_counts_frame(spark, result.stage_rows)


def sort_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold department rows numbered by headcount, largest first, with a stable tie-break."""
    store = _store(spark, "sorted")
    medallion.run_medallion(spark, _employees(spark, data_dir), load_table(spark, data_dir, DEPARTMENTS), store, run_timestamp())
    return metrics.positions_by_size(store.read(spark, "gold", "department_metrics"))


# --- single operators over the extract -------------------------------------------------------


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row with run instant, source file URI and run date appended."""
    return cleaning.ingest_metadata(_employees(spark, data_dir), run_timestamp())


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN in INT and DOUBLE columns filled with each column's lower median."""
    return cleaning.impute_median(_employees(spark, data_dir))


def fill_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null in every string column replaced by N/A."""
    return cleaning.fill_null_strings(_employees(spark, data_dir))


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """hire_date text turned into a date; unparsable text gives null."""
    return cleaning.coerce_date(_employees(spark, data_dir), "hire_date")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary of each API employee object, as its text and converted to double."""
    pages = api.parse_pages(load_table(spark, data_dir, API).where(F.col("status_code") == 200))
    el = pages.where(F.col("_is_page")).select("response_id", F.posexplode("_page.data").alias("position", "e"))
    return el.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        json_value_text("e.salary").alias("salary_text"),
        json_value_double("e.salary", text_to_double).alias("salary"),
    )


def derived_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: rounded salary extremes, their range, high performers and share."""
    return metrics.derived_kpis(_employees(spark, data_dir), ["department_id"])


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with department name and manager by a left join on department_id."""
    return enrich.enrich_lookup(
        _employees(spark, data_dir), load_table(spark, data_dir, DEPARTMENTS), "department_id", medallion.DEPARTMENT_COLUMNS
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extract rows, every column compared."""
    return cleaning.dedup_rows(_employees(spark, data_dir))


def approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of department_id, salary and score within a 0.1% rank error."""
    return metrics.approx_medians(_employees(spark, data_dir), ["department_id", "salary", "score"])


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: rows and rounded salary statistics and mean score."""
    return metrics.group_stats(_employees(spark, data_dir), ["department_id"])


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: rows and rows with score at least 4.0."""
    return metrics.conditional_count(_employees(spark, data_dir), ["department_id"])


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense salary rank within each department, highest first."""
    df = _employees(spark, data_dir).select("employee_id", "department_id", "salary", "updated_at", "landed_at")
    return enrich.rank_in_group(df, "salary", "department_id", "salary_rank")


def group_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its department's mean salary."""
    df = _employees(spark, data_dir).select("employee_id", "department_id", "salary", "updated_at", "landed_at")
    return enrich.group_average(df, "salary", "department_id", "dept_avg_salary")


# --- quality rules and feature transforms ----------------------------------------------------


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract columns against the declared schema: ok, mistyped, missing or extra.

    The conformed rows (expected columns in order, failed casts and missing
    columns null) are written to silver.
    """
    store = _store(spark, "schema")
    hr = _employees(spark, data_dir)
    store.write(quality.conform_to_schema(hr, EXPECTED_EMPLOYEE_SCHEMA), "silver", "employees_conformed")
    return quality.schema_report(spark, hr, EXPECTED_EMPLOYEE_SCHEMA)


def employee_features(hr: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Labels normalized, salary by department median, score 0.0, tenure and band added."""
    df = cleaning.normalize_labels(hr, "department")
    df = cleaning.impute_group_median(df, "salary", "department")
    df = cleaning.fill_constant(df, "score", 0.0)
    df = enrich.add_tenure_years(df, "hire_date", F.lit(as_of))
    return enrich.add_salary_band(df, "salary")


def feature_checks(df: DataFrame) -> DataFrame:
    """Rows breaking the feature rules: null salary or score, negative tenure, unknown band."""
    bands = ["Junior", "Mid", "Senior", "Staff", "Principal"]
    return df.agg(
        F.count_if(F.col("salary").isNull() | F.isnan("salary")).alias("null_salary"),
        F.count_if(F.col("score").isNull() | F.isnan("score")).alias("null_score"),
        F.count_if(F.col("tenure_years") < 0).alias("negative_tenure"),
        F.count_if(~F.col("salary_band").isin(*bands)).alias("unknown_band"),
    )


def employee_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized labels, department-median salary, zero-filled score, tenure and band."""
    out = employee_features(_employees(spark, data_dir))
    log.info("feature checks: %s", feature_checks(out).first().asDict())
    return out


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feature transform kept the extract's row count."""
    hr = _employees(spark, data_dir)
    return quality.row_count_check(hr, employee_features(hr))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct department label with its normalized form and row count."""
    counts = _employees(spark, data_dir).groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    return cleaning.normalize_labels(counts, "department", "label").select("department", "label", "rows")


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing salary filled with its normalized department's median, else the overall median."""
    hr = _employees(spark, data_dir)
    labelled = cleaning.normalize_labels(hr, "department")
    return cleaning.impute_group_median(labelled, "salary", "department")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing scores filled with 0.0."""
    return cleaning.fill_constant(_employees(spark, data_dir), "score", 0.0)


def tenure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of service from the parsed hire date to 2025-01-01, never negative."""
    df = _employees(spark, data_dir).select("employee_id", "updated_at", "hire_date")
    return enrich.add_tenure_years(df, "hire_date", F.lit(AS_OF_DATE))


def salary_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's salary band."""
    df = _employees(spark, data_dir).select("employee_id", "updated_at", "salary")
    return df.withColumn("salary_band", salary_band("salary"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version keys (employee_id, updated_at) held by more than one row."""
    return quality.duplicate_keys(_employees(spark, data_dir), ["employee_id", "updated_at"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and NaNs per column of the extract, in one pass."""
    return quality.null_report(_employees(spark, data_dir), REQUIRED_EMPLOYEE_COLUMNS)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their documented ranges in employees, reviews and trainings."""
    tables_ = {
        EMPLOYEES: _employees(spark, data_dir),
        REVIEWS: load_table(spark, data_dir, REVIEWS),
        TRAININGS: load_table(spark, data_dir, TRAININGS),
    }
    rules = [
        quality.RangeRule(EMPLOYEES, "salary", 0.0, None),
        quality.RangeRule(EMPLOYEES, "score", 0.0, 5.0),
        quality.RangeRule(REVIEWS, "score", 0.0, 5.0),
        quality.RangeRule(TRAININGS, "hours", 0.0, None),
    ]
    return quality.range_report(tables_, rules)


def validate_employee_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule report of an extract batch; accepted and quarantined rows are written.

    The rules run once: flagged rows are written partitioned by outcome, so the
    accepted and quarantined tables are its two partitions and the report reads
    only the rule flags.
    """
    store = _store(spark, "validation")
    result = quality.validate(
        _employees(spark, data_dir),
        not_null=REQUIRED_EMPLOYEE_COLUMNS,
        ranges=[("salary", 0.0, None), ("score", 0.0, 5.0)],
        unique=["employee_id", "updated_at"],
    )
    outcome = F.when(F.size("failed_rules") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    store.write(result.flagged.withColumn("outcome", outcome), "silver", "employees_validated", partition_by=["outcome"])
    stored = quality.Validation(store.read(spark, "silver", "employees_validated"), result.rules, result.columns)
    store.write(stored.report, "gold", "employee_validation_report")
    return store.read(spark, "gold", "employee_validation_report")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key values without a parent row, for every declared foreign key."""
    tables_ = {name: load_table(spark, data_dir, name) for name in (EMPLOYEES, DEPARTMENTS, REVIEWS, TRAININGS)}
    keys = [
        quality.ForeignKey(EMPLOYEES, "department_id", DEPARTMENTS, "department_id"),
        quality.ForeignKey(REVIEWS, "employee_id", EMPLOYEES, "employee_id"),
        quality.ForeignKey(REVIEWS, "reviewer_id", EMPLOYEES, "employee_id"),
        quality.ForeignKey(TRAININGS, "employee_id", EMPLOYEES, "employee_id"),
    ]
    return quality.foreign_key_violations(tables_, keys)


def mask_pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail hashed with a salt, name starred after each initial, salary floored to 10,000."""
    return cleaning.mask_pii(_employees(spark, data_dir))


def standardize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded employee keys and upper-case underscore department keys."""
    df = _employees(spark, data_dir).select("employee_id", "updated_at", "department")
    return cleaning.standardize_keys(df, "employee_id", "department")


def redact_review_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review comments with e-mails, CPF numbers and phones replaced, and the count found."""
    df = load_table(spark, data_dir, REVIEWS).select("review_id", "comments")
    return cleaning.redact_text(df, "comments", "comments_redacted", "pii_found").select(
        "review_id", "comments_redacted", "pii_found"
    )


def resolve_department_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labels mapped to department ids by name, with contradicting rows counted."""
    return workforce.resolve_department_labels(_employees(spark, data_dir), load_table(spark, data_dir, DEPARTMENTS))


# --- workforce analytics ---------------------------------------------------------------------


def retention_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hires, exits, headcount and turnover of the whole workforce, 2019-2024."""
    return workforce.retention_turnover(spark, _employees(spark, data_dir))


def salary_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire-year cohort median pay against the department median, with p90/p10 spread."""
    return workforce.salary_equity(_employees(spark, data_dir))


def headcount_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 month-end headcount per department from a linear trend over 2019-2024."""
    return workforce.headcount_forecast(_employees(spark, data_dir))


def _attrition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.attrition_features(
        _employees(spark, data_dir), load_table(spark, data_dir, REVIEWS), load_table(spark, data_dir, TRAININGS)
    )


def attrition_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-employee features for attrition models and the left-company label."""
    return _attrition_features(spark, data_dir)


def attrition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of leaving, trained on four in five employees; every employee scored."""
    store = _store(spark, "attrition")
    model_path = f"{store.roots['gold']}/models/attrition"
    store.write(_attrition_features(spark, data_dir), "silver", "attrition_features")
    scored = models.attrition_risk(store.read(spark, "silver", "attrition_features"), model_path)
    store.write(scored, "gold", "attrition_risk")
    return store.read(spark, "gold", "attrition_risk")


def promotion_readiness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's chance of a promotion-sized raise within a year, from pay history, reviews and training.

    The model learns from what was known a year before the latest record and the raises that followed.
    """
    store = _store(spark, "promotion")
    sources = _employees(spark, data_dir), load_table(spark, data_dir, REVIEWS), load_table(spark, data_dir, TRAININGS)
    now = sources[0].agg(F.max("updated_at")).first()[0]
    store.write(models.promotion_training_rows(*sources, now - dt.timedelta(days=365)), "silver", "promotion_history")
    store.write(models.promotion_features(*sources, now), "silver", "promotion_features")
    past, current = (store.read(spark, "silver", name) for name in ("promotion_history", "promotion_features"))
    store.write(models.promotion_readiness(past, current, f"{store.roots['gold']}/models/promotion"), "gold", "promotion_readiness")
    return store.read(spark, "gold", "promotion_readiness")


def latest_review_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's most recent review and review count."""
    return workforce.latest_review_per_employee(load_table(spark, data_dir, REVIEWS))


def training_summary_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: trainings, completed, hours and distinct courses."""
    return workforce.training_summary_per_employee(load_table(spark, data_dir, TRAININGS))


def payroll_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current active payroll per department against its 2024 payroll budget."""
    return workforce.payroll_vs_budget(_employees(spark, data_dir), load_table(spark, data_dir, BUDGET))


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end headcount per department from the version history."""
    return workforce.monthly_headcount(_employees(spark, data_dir))


def turnover_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly exits and turnover rate per department."""
    return workforce.turnover_by_department(_employees(spark, data_dir))


def band_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees per department and salary band, with shares."""
    return workforce.band_mix(_employees(spark, data_dir))


def review_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly review volume, mean score and high-performer share per department."""
    return workforce.review_score_trend(load_table(spark, data_dir, REVIEWS), _employees(spark, data_dir))


def training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active employees per department with a 2024 training completed."""
    return workforce.training_coverage(_employees(spark, data_dir), load_table(spark, data_dir, TRAININGS))


def duplicate_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What deduplication removes from the extract: copies and redeliveries."""
    return workforce.duplicate_reduction(_employees(spark, data_dir))


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p10, p50, p90 of active salaries per department."""
    return workforce.salary_quantiles_approx(_employees(spark, data_dir))


def distinct_employees_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct employees per department."""
    return workforce.distinct_employees(_employees(spark, data_dir))


# Currency labels as typed in budget lines, mapped to ISO codes.
CURRENCY_CODES = {"BRL": "BRL", "brl": "BRL", "R$": "BRL"}


def budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget per department, fiscal year and category over distinct lines, currency labels unified."""
    return workforce.budget_summary(load_table(spark, data_dir, BUDGET), CURRENCY_CODES)


def budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 budget per department and category from the 2019-2024 yearly trend."""
    return workforce.budget_forecast(load_table(spark, data_dir, BUDGET))


def reviewer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews written, employees reviewed, mean score given, self-reviews and unknown reviewees."""
    return workforce.reviewer_load(load_table(spark, data_dir, REVIEWS), _employees(spark, data_dir))


# --- API payloads ----------------------------------------------------------------------------


def flatten_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee object of each landed API body; one null row for other bodies."""
    return api.flatten_payload(load_table(spark, data_dir, API))


def api_employee_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows from usable API pages; unusable responses quarantined with a reason."""
    store = _store(spark, "api")
    usable, quarantined = api.split_responses(load_table(spark, data_dir, API))
    store.write(quarantined, "bronze", "api_responses_quarantined")
    store.write(api.typed_employees(usable), "bronze", "api_employees")
    return store.read(spark, "bronze", "api_employees")


# --- history, merges and layer tables --------------------------------------------------------


def employee_profile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee: current record, department name, review and training summaries."""
    store = _store(spark, "profile")
    profile = workforce.employee_profile(
        _employees(spark, data_dir),
        load_table(spark, data_dir, DEPARTMENTS),
        load_table(spark, data_dir, REVIEWS),
        load_table(spark, data_dir, TRAININGS),
    )
    store.write(profile, "gold", "employee_profile")
    return store.read(spark, "gold", "employee_profile")


def employee_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table as known on 2022-07-01 UTC: latest arrived version per employee."""
    return history.snapshot_as_of(_employees(spark, data_dir), SNAPSHOT_AS_OF)


def employee_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each employee, written as a silver table."""
    store = _store(spark, "history")
    store.write(history.version_history(_employees(spark, data_dir)), "silver", "employee_history")
    return store.read(spark, "silver", "employee_history")


def upsert_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed merged by landing year into a current-state table, one batch merged twice."""
    state = CurrentState(spark, new_run_dir(spark, "upsert"))
    feed = _employees(spark, data_dir)
    year = F.year(F.col("landed_at"))
    batches = [
        feed.where(year <= 2020),
        feed.where((year > 2020) & (year <= 2022)),
        feed.where((year > 2020) & (year <= 2022)),
        feed.where(year > 2022),
    ]
    for batch in batches:
        state.merge(batch)
    return state.read(feed)


def layer_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold/departments after overwrite, append, ignore and a refused error-mode write."""
    store = _store(spark, "modes")
    depts = load_table(spark, data_dir, DEPARTMENTS)
    store.write(depts, "gold", "departments", mode="overwrite")
    store.write(depts, "gold", "departments", mode="append")
    store.write(depts, "gold", "departments", mode="ignore")
    try:
        store.write(depts, "gold", "departments", mode="error")
    except Exception as exc:
        log.info("error mode refused an existing table: %s", type(exc).__name__)
    else:
        raise RuntimeError("error mode wrote over an existing table")
    try:
        store.write(depts, "platinum", "departments")
    except ValueError as exc:
        log.info("refused: %s", exc)
    return store.read(spark, "gold", "departments")


def layer_write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract written to silver partitioned by department_id and read back unchanged."""
    store = _store(spark, "partitioned")
    hr = _employees(spark, data_dir)
    store.write(hr, "silver", "employees_by_department", partition_by=["department_id"])
    return store.read(spark, "silver", "employees_by_department", schema=hr.schema).select(*hr.columns)


def bronze_audit_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze partitioned by UTC landing date, one date reloaded, and the audit per date and file."""
    base = new_run_dir(spark, "audit")
    bronze_path = f"{base}/bronze/employees"
    hr = _employees(spark, data_dir)
    tables.load_by_landing_date(hr, bronze_path)
    first_day = hr.agg(F.min(utc_date("landed_at")).alias("d")).first()["d"]
    if first_day is not None:
        tables.load_by_landing_date(hr.where(utc_date("landed_at") == F.lit(first_day)), bronze_path)
    audit = tables.landing_audit(spark.read.parquet(bronze_path))
    audit.write.mode("errorifexists").parquet(f"{base}/gold/landing_audit")
    return spark.read.parquet(f"{base}/gold/landing_audit")


def zorder_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract rewritten along a Z-order curve of department_id and updated_at."""
    path = f"{new_run_dir(spark, 'zorder')}/silver/employees_zorder"
    hr = _employees(spark, data_dir)
    zorder(hr, path, ["department_id", "updated_at"], files=files_for(hr.count()))
    return spark.read.parquet(path)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract read as typed rows, exactly as stored."""
    return read_parquet(spark, table_path(data_dir, EMPLOYEES))


def reporting_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed people below each manager, directly and through all levels, from everyone's latest assignment."""
    latest = load_table(spark, data_dir, ASSIGNMENTS).groupBy("employee_id").agg(F.max(F.struct("start_date", "assignment_id", "manager_id")).alias("last"))
    lines = latest.select(F.col("employee_id").alias("member"), F.col("last.manager_id").alias("manager"))
    employed = history.employed_now(_employees(spark, data_dir)).select(F.col("employee_id").alias("member"))
    found = hierarchy.span_of_control(lines, employed, new_run_dir(spark, "reporting-lines"))
    return found.withColumnsRenamed({"manager": "manager_id", "counted": "employed"})


def employee_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees missing from the extract or the API, and where the API contradicts the extract as it stood."""
    pages = api.parse_pages(load_table(spark, data_dir, API).where("status_code = 200")).where("_is_page")
    found = pages.select("fetched_at", "response_id", F.posexplode("_page.data").alias("position", "e")).where("e.employeeId is not null").select(
        F.col("e.employeeId").alias("employee_id"), "fetched_at", "response_id", "position", F.col("e.contact.email").alias("email"),
        F.col("e.department.id").alias("department_id"), json_value_double("e.salary", plain_decimal_to_double).alias("salary"),
    )
    return workforce.reconcile_sources(_employees(spark, data_dir), found)


def monthly_payroll_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every employee earned in each month of 2019 to 2024, written by month beside a list of unpaid employed days."""
    run_dir = new_run_dir(spark, "payroll")
    spans = workforce.employed_spans(_employees(spark, data_dir), dt.date(workforce.FIRST_YEAR, 1, 1), dt.date(workforce.LAST_YEAR + 1, 1, 1))
    spans.write.parquet(f"{run_dir}/employed_spans")
    spans = read_parquet(spark, f"{run_dir}/employed_spans")
    unpaid = spans.where("salary is null").groupBy("employee_id").agg(F.min("start").alias("first_day"), F.sum(F.datediff("stop", "start")).alias("days"))
    unpaid.write.parquet(f"{run_dir}/employed_without_salary")
    workforce.monthly_payroll(spans).write.partitionBy("month").parquet(f"{run_dir}/payroll")
    return read_parquet(spark, f"{run_dir}/payroll").select("employee_id", "month", "paid_days", "gross_pay")


def personal_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table without names and e-mails of people who left before 2023; reviews and API pages are written too.

    Logs how many rows changed in each table, which is all that is kept about the run.
    """
    run_dir = new_run_dir(spark, "erasure")
    given = [load_table(spark, data_dir, t) for t in (EMPLOYEES, REVIEWS, API)]
    for table, erased in erasure.erase_people(*given, ERASE_LEFT_BEFORE).items():
        changed = Observation(table)
        erased.observe(changed, F.count_if("_changed").alias("rows")).drop("_changed").write.parquet(f"{run_dir}/{table}")
        log.info("erasure changed %d rows of %s", changed.get["rows"], table)
    return read_parquet(spark, f"{run_dir}/{EMPLOYEES}")


def _whole_days(first: dt.date, last: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The first and the last microsecond (UTC) of a run of days."""
    start = lambda day: dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return start(first), start(last + dt.timedelta(days=1)) - dt.timedelta(microseconds=1)


#: Audit requests for changed employee records: the values that the rows asked for lie between.
AUDIT_REQUESTS = {
    1: {"department_id": (107, 107), "updated_at": _whole_days(dt.date(2023, 1, 1), dt.date(2023, 3, 31))},
    2: {"department_id": (134, 134)},
    3: {"updated_at": _whole_days(dt.date(2022, 6, 13), dt.date(2022, 6, 19))},
}


def clustered_change_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed records for each audit request, from the files of the clustered table that can hold them."""
    run_dir, hr = new_run_dir(spark, "lookup"), _employees(spark, data_dir)
    columns = ["department_id", "updated_at"]
    zorder(hr, f"{run_dir}/silver/employees", columns, files=files_for(hr.count()))
    table = ClusteredTable(spark, f"{run_dir}/silver/employees", f"{run_dir}/silver/employees_index", columns, hr.schema)
    table.build_index()
    found = []
    for request, ranges in AUDIT_REQUESTS.items():
        rows, opened, skipped = table.read(**ranges)
        log.info("audit request %d opens %d files and skips %d", request, opened, skipped)
        found.append(rows.select(F.lit(request).alias("request"), *hr.columns))
    return reduce(DataFrame.unionByName, found)
