SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, landed_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM hr_employees GROUP BY ALL
