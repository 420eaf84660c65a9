WITH c AS (SELECT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at, landed_file, landed_at, count(*) AS n FROM hr_employees GROUP BY ALL)
SELECT employee_id, updated_at, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS distinct_rows
FROM c GROUP BY employee_id, updated_at HAVING sum(n) > 1
