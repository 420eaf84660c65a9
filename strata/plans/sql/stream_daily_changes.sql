SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, department_id, CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM hr_employees GROUP BY ALL
