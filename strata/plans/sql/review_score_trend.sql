WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1),
v AS (SELECT c.department_id, year(r.review_date) AS year, r.score FROM performance_reviews r JOIN cur c ON r.employee_id = c.employee_id
      WHERE r.review_date IS NOT NULL AND r.score BETWEEN 0 AND 5 AND NOT isnan(r.score))
SELECT department_id, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS reviews, CAST(round(CAST(avg(score) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_score,
       (CASE WHEN count(*) = 0 THEN NULL ELSE CAST(round(CAST(100.0 * count_if(score >= 4.0) / count(*) AS DECIMAL(38,10)), 1) AS DOUBLE) END) AS high_share_pct
FROM v GROUP BY department_id, year
