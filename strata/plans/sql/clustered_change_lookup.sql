WITH h AS (SELECT *, (updated_at AT TIME ZONE 'UTC')::DATE AS day FROM hr_employees)
SELECT 1 AS request, * EXCLUDE (day) FROM h WHERE department_id = 107 AND day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
UNION ALL SELECT 2, * EXCLUDE (day) FROM h WHERE department_id = 134
UNION ALL SELECT 3, * EXCLUDE (day) FROM h WHERE day BETWEEN DATE '2022-06-13' AND DATE '2022-06-19'
