WITH 
months AS (SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS last_day
           FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)),
st AS (SELECT m.month, e.employee_id, e.department_id, e.is_active,
              row_number() OVER (PARTITION BY m.month, e.employee_id ORDER BY e.updated_at DESC, e.landed_at DESC, e.landed_file DESC, e.department_id DESC NULLS LAST, e.is_active DESC NULLS LAST) AS rn
       FROM months m JOIN hr_employees e ON CAST(timezone('UTC', e.updated_at) AS DATE) <= m.last_day),
mh AS (SELECT department_id, month, CAST(count(*) AS BIGINT) AS headcount FROM st WHERE rn = 1 AND coalesce(is_active, true)
       GROUP BY department_id, month),
yh AS (SELECT department_id, year(month) AS year, sum(headcount) / 12.0 AS avg_headcount FROM mh GROUP BY 1, 2),
fx AS (SELECT employee_id, department_id, updated_at FROM hr_employees WHERE is_active = false
       QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at, landed_at, landed_file, department_id NULLS FIRST) = 1),
ex AS (SELECT department_id, year(CAST(timezone('UTC', updated_at) AS DATE)) AS year, count(*) AS exits FROM fx
       WHERE year(CAST(timezone('UTC', updated_at) AS DATE)) BETWEEN 2019 AND 2024 GROUP BY 1, 2)
SELECT coalesce(ex.department_id, yh.department_id) AS department_id, CAST(coalesce(ex.year, yh.year) AS INTEGER) AS year,
       CAST(coalesce(ex.exits, 0) AS BIGINT) AS exits, CAST(coalesce(yh.avg_headcount, 0.0) AS DOUBLE) AS avg_headcount,
       CASE WHEN coalesce(yh.avg_headcount, 0) = 0 THEN NULL ELSE coalesce(ex.exits, 0) / yh.avg_headcount END AS turnover_rate
FROM ex FULL OUTER JOIN yh ON ex.department_id IS NOT DISTINCT FROM yh.department_id AND ex.year = yh.year
WHERE coalesce(ex.exits, 0) > 0 OR coalesce(yh.avg_headcount, 0) > 0
