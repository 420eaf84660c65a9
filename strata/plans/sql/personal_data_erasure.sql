WITH gone AS (
  SELECT employee_id FROM (SELECT *, rank() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS r FROM hr_employees)
  WHERE r = 1 GROUP BY 1 HAVING count(*) FILTER (WHERE is_active IS DISTINCT FROM false) = 0 AND max(updated_at) < TIMESTAMPTZ '2023-01-01 00:00:00+00')
SELECT * REPLACE (CASE WHEN employee_id NOT IN (SELECT * FROM gone) THEN name END AS name, CASE WHEN employee_id NOT IN (SELECT * FROM gone) THEN email END AS email)
FROM hr_employees
