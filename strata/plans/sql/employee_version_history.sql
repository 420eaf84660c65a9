WITH v AS (SELECT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at, min(landed_at) AS first_landed_at FROM hr_employees GROUP BY ALL),
n AS (SELECT *, row_number() OVER w AS version_no, lead(updated_at) OVER w AS valid_to FROM v
      WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at, first_landed_at, name NULLS FIRST, email NULLS FIRST, department_id NULLS FIRST, department NULLS FIRST, salary NULLS FIRST, hire_date NULLS FIRST, score NULLS FIRST, is_active NULLS FIRST, termination_date NULLS FIRST))
SELECT employee_id, CAST(version_no AS INTEGER) AS version_no, name, email, department_id, department, salary, hire_date, score, is_active, termination_date,
       updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current, first_landed_at
FROM n
