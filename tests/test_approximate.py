"""Approximate queries stay within their stated error against exact computations."""

from __future__ import annotations

import math

import duckdb
import pytest

from strata.plans import jobs


def _con(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hr_employees AS SELECT * FROM read_parquet('{data_dir}/hr_employees.parquet')")
    return con


def _ranks_ok(values, got, q, tol):
    """got is a value whose 1-based rank r among sorted values satisfies |r - ceil(q n)| <= tol n."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = _con(d)
    for r in jobs.approx_median(spark, d).collect():
        c = r["column_name"]
        vals = sorted(v for (v,) in con.execute(f"SELECT CAST({c} AS DOUBLE) FROM hr_employees WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall())
        assert r["values"] == len(vals)
        assert _ranks_ok(vals, r["median"], 0.5, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_quantiles_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = _con(d)
    rows = con.execute(
        """
        WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id
                     ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST,
                     department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST,
                     score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1)
        SELECT department_id, list(salary ORDER BY salary) FROM cur
        WHERE is_active AND salary IS NOT NULL AND NOT isnan(salary) GROUP BY department_id
        """
    ).fetchall()
    exact = {k: v for k, v in rows}
    got = {r["department_id"]: r for r in jobs.salary_quantiles_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, vals in exact.items():
        assert got[k]["employees"] == len(vals)
        for name, q in [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)]:
            assert _ranks_ok(vals, got[k][name], q, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_employees(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = _con(d).execute("SELECT department_id, count(*), count(DISTINCT employee_id) FROM hr_employees GROUP BY department_id").fetchall()
    got = jobs.distinct_employees_approx(spark, d).select("department_id", "rows", "employees").collect()
    assert sorted(map(tuple, got), key=str) == sorted(exact, key=str)


def test_attrition_model_beats_chance_on_held_out(spark, data_root):
    d = f"{data_root}/sf0.01"
    scored = jobs.attrition_risk_model(spark, d).collect()
    held = [(r["risk"], r["left_company"]) for r in scored if r["employee_id"] % 5 == 0]
    pos = [s for s, y in held if y]
    neg = [s for s, y in held if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert all(0.0 <= s <= 1.0 for s, _ in held)
    assert auc >= 0.65
