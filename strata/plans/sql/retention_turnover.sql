WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1), hires AS (SELECT employee_id, min(TRY_CAST(regexp_extract(regexp_replace(hire_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$', 1) AS DATE)) AS first_hire_date FROM hr_employees GROUP BY employee_id),
emp AS (SELECT h.first_hire_date AS hire, c.termination_date AS ex FROM cur c JOIN hires h USING (employee_id) WHERE h.first_hire_date IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS ms, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
           FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m))
SELECT *, CASE WHEN headcount_start = 0 THEN NULL ELSE exits / headcount_start END AS turnover_rate FROM (
SELECT ms AS month,
       CAST((SELECT count(*) FROM emp WHERE hire BETWEEN ms AND me) AS BIGINT) AS hires,
       CAST((SELECT count(*) FROM emp WHERE ex BETWEEN ms AND me) AS BIGINT) AS exits,
       CAST((SELECT count(*) FROM emp WHERE hire < ms AND NOT coalesce(ex < ms, false)) AS BIGINT) AS headcount_start,
       CAST((SELECT count(*) FROM emp WHERE hire <= me AND NOT coalesce(ex <= me, false)) AS BIGINT) AS headcount_end
FROM months)
