WITH j AS (SELECT e.*, d.name AS department_name FROM hr_employees e LEFT JOIN departments d ON e.department_id = d.department_id)
SELECT department_id, department_name, CAST(count(*) AS BIGINT) AS employee_rows, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees,
       CAST(round(CAST(avg((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_salary, CAST(round(CAST(min((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min_salary, CAST(round(CAST(max((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_salary,
       CAST(round(CAST(avg((CASE WHEN isnan(score) THEN NULL ELSE score END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_score, CAST(count_if(score >= 4.0 AND NOT isnan(score)) AS BIGINT) AS high_performers
FROM j GROUP BY department_id, department_name
