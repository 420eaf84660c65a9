WITH v AS (SELECT employee_id, department_id, salary, updated_at, landed_at, (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS s FROM hr_employees),
r AS (SELECT department_id, s, dense_rank() OVER (PARTITION BY department_id ORDER BY s DESC) AS rk
      FROM (SELECT DISTINCT department_id, s FROM v WHERE s IS NOT NULL)),
n AS (SELECT department_id, count(DISTINCT s) AS nd FROM v GROUP BY department_id)
SELECT v.employee_id, v.department_id, v.salary, v.updated_at, v.landed_at,
       CAST(coalesce(r.rk, n.nd + 1) AS INTEGER) AS salary_rank
FROM v LEFT JOIN r ON v.department_id IS NOT DISTINCT FROM r.department_id AND v.s = r.s
       LEFT JOIN n ON v.department_id IS NOT DISTINCT FROM n.department_id
