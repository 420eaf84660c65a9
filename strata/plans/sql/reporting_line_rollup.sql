WITH RECURSIVE line AS (
  SELECT employee_id AS e, arg_max(coalesce(nullif(manager_id, employee_id), -1), (start_date, assignment_id)) AS m FROM job_assignments GROUP BY 1),
employed AS (
  SELECT employee_id AS e FROM (SELECT *, rank() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS r FROM hr_employees)
  WHERE r = 1 GROUP BY 1 HAVING count(*) FILTER (WHERE NOT is_active) = 0),
up AS (
  SELECT e, m, 1 AS steps, [e, m] AS seen FROM line JOIN employed USING (e) WHERE m <> -1
  UNION ALL
  SELECT up.e, line.m, steps + 1, list_append(seen, line.m) FROM up JOIN line ON up.m = line.e WHERE line.m <> -1 AND NOT list_contains(seen, line.m))
SELECT m AS manager_id, m IN (SELECT e FROM employed) AS employed, count(*) FILTER (WHERE steps = 1) AS direct_reports,
       count(*) AS total_reports, CAST(max(steps) AS INTEGER) AS levels
FROM up GROUP BY m
