WITH 
months AS (SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS last_day
           FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)),
st AS (SELECT m.month, e.employee_id, e.department_id, e.is_active,
              row_number() OVER (PARTITION BY m.month, e.employee_id ORDER BY e.updated_at DESC, e.landed_at DESC, e.landed_file DESC, e.department_id DESC NULLS LAST, e.is_active DESC NULLS LAST) AS rn
       FROM months m JOIN hr_employees e ON CAST(timezone('UTC', e.updated_at) AS DATE) <= m.last_day),
mh AS (SELECT department_id, month, CAST(count(*) AS BIGINT) AS headcount FROM st WHERE rn = 1 AND coalesce(is_active, true)
       GROUP BY department_id, month)
SELECT * FROM mh
