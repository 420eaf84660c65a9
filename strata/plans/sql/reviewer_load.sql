WITH k AS (SELECT DISTINCT employee_id AS known FROM hr_employees),
r AS (SELECT p.*, k.known FROM performance_reviews p LEFT JOIN k ON p.employee_id = k.known WHERE p.reviewer_id IS NOT NULL)
SELECT reviewer_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT employee_id) AS BIGINT) AS reviewees,
       CAST(round(CAST(avg(CASE WHEN score BETWEEN 0 AND 5 AND NOT isnan(score) THEN score END) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_score_given,
       CAST(coalesce(count_if(employee_id = reviewer_id), 0) AS BIGINT) AS self_reviews,
       CAST(count_if(employee_id IS NOT NULL AND known IS NULL) AS BIGINT) AS unknown_reviewees
FROM r GROUP BY reviewer_id
