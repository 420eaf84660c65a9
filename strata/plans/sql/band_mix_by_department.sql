WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1),
b AS (SELECT department_id, (CASE WHEN salary IS NULL OR isnan(salary) THEN NULL WHEN salary < 60000 THEN 'Junior' WHEN salary < 80000 THEN 'Mid' WHEN salary < 100000 THEN 'Senior' WHEN salary < 130000 THEN 'Staff' ELSE 'Principal' END) AS salary_band FROM cur WHERE is_active),
c AS (SELECT department_id, salary_band, count(*) AS employees FROM b GROUP BY ALL)
SELECT department_id, salary_band, CAST(employees AS BIGINT) AS employees,
       CAST(round(CAST(100.0 * employees / sum(employees) OVER (PARTITION BY department_id) AS DECIMAL(38,10)), 1) AS DOUBLE) AS share_pct
FROM c
