WITH t AS (SELECT (SELECT count(*) FROM hr_employees) AS rows,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM hr_employees)) AS distinct_rows,
                  (SELECT count(*) FROM (SELECT DISTINCT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at FROM hr_employees)) AS distinct_records)
SELECT CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(distinct_records AS BIGINT) AS distinct_records,
       CAST(round(CAST(100.0 * (rows - distinct_rows) / rows AS DECIMAL(38,10)), 2) AS DOUBLE) AS exact_copy_pct, CAST(round(CAST(100.0 * (rows - distinct_records) / rows AS DECIMAL(38,10)), 2) AS DOUBLE) AS reduction_pct
FROM t
