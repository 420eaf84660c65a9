"""Physical plans: no cross joins or Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from strata.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")

LAZY_JOBS = [
    "dedup_rows", "group_stats", "derived_kpis", "enrich_lookup", "rank_in_group", "group_average", "check_unique",
    "check_not_null", "check_range", "check_foreign_key", "normalize_labels", "impute_group_median",
    "resolve_department_labels", "retention_turnover", "salary_equity", "headcount_forecast",
    "attrition_feature_table", "monthly_headcount", "turnover_rate_by_department", "payroll_vs_budget",
    "band_mix_by_department", "review_score_trend", "training_coverage", "duplicate_reduction",
    "salary_quantiles_approx", "distinct_employees_approx", "employee_snapshot_as_of", "flatten_json_payload",
    "latest_review_per_employee", "training_summary_per_employee", "budget_summary", "reviewer_load", "budget_forecast",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.monthly_headcount(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "salary" not in scan and "hire_date" not in scan and "updated_at" in scan


CURRENT_RECORD_COLUMNS = {
    "retention_turnover": {"hire_date", "termination_date"},
    "headcount_forecast": {"hire_date", "termination_date", "department_id"},
    "salary_equity": {"hire_date", "is_active", "department_id", "salary"},
    "payroll_vs_budget": {"is_active", "department_id", "salary"},
    "band_mix_by_department": {"is_active", "department_id", "salary"},
    "review_score_trend": {"department_id"},
    "training_coverage": {"is_active", "department_id"},
    "salary_quantiles_approx": {"is_active", "department_id", "salary"},
}


@pytest.mark.parametrize("name", CURRENT_RECORD_COLUMNS)
def test_current_record_jobs_read_only_what_they_use(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    scans = [set(re.findall(r"(\w+)#\d+", columns)) for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)]
    employee_scans = [columns for columns in scans if "updated_at" in columns]
    assert employee_scans
    for columns in employee_scans:
        assert columns <= CURRENT_RECORD_COLUMNS[name] | {"employee_id", "updated_at", "landed_at", "landed_file"}


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.training_coverage(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "completion_date" in line]
    assert scans and "completion_date" in scans[0].split("PushedFilters:")[1].split("]")[0]
