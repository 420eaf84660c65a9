"""Every job with reference SQL returns exactly what the SQL states, on clean and odd data."""

from __future__ import annotations

import pytest

from strata.plans import jobs
from strata.plans.sql import RUN_STAMPED, reference_sql
from tests.oracle import compare

# Jobs whose function name differs from the result they compute.
JOB_FUNCTIONS = {"salary_band": jobs.salary_band_job}

LIBRARY_JOBS = sorted(
    n for n in reference_sql(include_run_stamped=True) if n in JOB_FUNCTIONS or hasattr(jobs, n)
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = JOB_FUNCTIONS.get(name) or getattr(jobs, name)
    sql = reference_sql(include_run_stamped=True)[name]
    ok, msg = compare(job(spark, data_dir), data_dir, sql, drop=RUN_STAMPED.get(name, []))
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_split_keeps_every_row(spark, data_root, folder):
    from pyspark.sql import functions as F

    from strata.operators import quality

    hr = spark.read.parquet(f"{data_root}/{folder}/hr_employees.parquet")
    result = quality.validate(
        hr, jobs.REQUIRED_EMPLOYEE_COLUMNS, [("salary", 0.0, None), ("score", 0.0, 5.0)], ["employee_id", "updated_at"]
    )
    accepted, quarantined = result.accepted, result.quarantined
    assert accepted.count() + quarantined.count() == hr.count()
    assert quarantined.where(F.size("failed_rules") == 0).count() == 0
    # No accepted row shares its version key with another accepted row.
    assert accepted.groupBy("employee_id", "updated_at").count().where("count > 1").count() == 0
