WITH state AS (  -- one row per change time: has the person left, and the highest valid salary
  SELECT employee_id, updated_at, count(*) FILTER (WHERE NOT is_active) > 0 AS gone, max(salary) FILTER (WHERE salary > 0 AND NOT isnan(salary)) AS pay
  FROM hr_employees GROUP BY ALL),
days AS (SELECT e.employee_id, d::DATE AS day, (d + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS until
         FROM (SELECT DISTINCT employee_id FROM hr_employees) e, generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS g(d)),
daily AS (
  SELECT days.employee_id, day, paid.pay
  FROM days ASOF JOIN state ON days.employee_id = state.employee_id AND days.until >= state.updated_at
            ASOF JOIN (SELECT * FROM state WHERE pay IS NOT NULL) paid ON days.employee_id = paid.employee_id AND days.until >= paid.updated_at
  WHERE NOT state.gone)
SELECT employee_id, date_trunc('month', day)::DATE AS month, CAST(count(*) AS INTEGER) AS paid_days, sum(pay / 12 / day(last_day(day))) AS gross_pay
FROM daily GROUP BY ALL
