WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1),
t AS (SELECT DISTINCT employee_id FROM trainings WHERE year(completion_date) = 2024 AND employee_id IS NOT NULL),
a AS (SELECT c.department_id, t.employee_id IS NOT NULL AS trained FROM cur c LEFT JOIN t ON c.employee_id = t.employee_id WHERE c.is_active)
SELECT department_id, CAST(count(*) AS BIGINT) AS active_employees, CAST(count_if(trained) AS BIGINT) AS trained,
       (CASE WHEN count(*) = 0 THEN NULL ELSE CAST(round(CAST(100.0 * count_if(trained) / count(*) AS DECIMAL(38,10)), 1) AS DOUBLE) END) AS coverage_pct
FROM a GROUP BY department_id
