WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1),
dn AS (SELECT department_id, min(name) AS department_name FROM departments GROUP BY department_id),
rv AS (SELECT employee_id, count(*) AS review_count, avg(CASE WHEN isnan(score) THEN NULL ELSE score END) AS avg_review_score, max(review_date) AS last_review_date
       FROM performance_reviews WHERE employee_id IS NOT NULL GROUP BY employee_id),
tr AS (SELECT employee_id, count(*) AS training_count, sum(hours) AS training_hours, count(completion_date) AS completed_trainings
       FROM trainings WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT c.employee_id, c.name, c.email, c.department_id, dn.department_name, c.salary, c.hire_date, c.score, c.is_active, c.termination_date, c.updated_at,
       CAST(coalesce(rv.review_count, 0) AS BIGINT) AS review_count, rv.avg_review_score, rv.last_review_date,
       CAST(coalesce(tr.training_count, 0) AS BIGINT) AS training_count, tr.training_hours, CAST(coalesce(tr.completed_trainings, 0) AS BIGINT) AS completed_trainings
FROM cur c LEFT JOIN dn ON c.department_id = dn.department_id LEFT JOIN rv ON c.employee_id = rv.employee_id LEFT JOIN tr ON c.employee_id = tr.employee_id
