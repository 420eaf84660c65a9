WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1), hires AS (SELECT employee_id, min(TRY_CAST(regexp_extract(regexp_replace(hire_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$', 1) AS DATE)) AS first_hire_date FROM hr_employees GROUP BY employee_id),
ver AS (SELECT employee_id, count(*) AS versions FROM (SELECT DISTINCT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at FROM hr_employees) GROUP BY employee_id),
rv AS (SELECT employee_id, count(*) AS review_count, avg(CASE WHEN isnan(score) THEN NULL ELSE score END) AS avg_review_score FROM performance_reviews WHERE employee_id IS NOT NULL GROUP BY employee_id),
tr AS (SELECT employee_id, sum(hours) AS training_hours FROM trainings WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT c.employee_id, c.department_id, CASE WHEN isnan(c.salary) THEN NULL ELSE c.salary END AS salary,
       CASE WHEN h.first_hire_date IS NULL THEN NULL ELSE greatest(date_diff('day', h.first_hire_date, coalesce(c.termination_date, DATE '2025-01-01')) / 365.25, 0.0) END AS tenure_years,
       CAST(ver.versions AS BIGINT) AS versions, CAST(coalesce(rv.review_count, 0) AS BIGINT) AS review_count, rv.avg_review_score,
       tr.training_hours, coalesce(NOT c.is_active, false) AS left_company
FROM cur c JOIN hires h USING (employee_id) JOIN ver USING (employee_id) LEFT JOIN rv USING (employee_id) LEFT JOIN tr USING (employee_id)
