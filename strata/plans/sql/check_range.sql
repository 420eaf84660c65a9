WITH r AS (
SELECT 'hr_employees' AS table_name, 'salary' AS column_name, CAST(0.0 AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(salary IS NOT NULL AND (isnan(salary) OR salary < 0.0)) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'hr_employees' AS table_name, 'score' AS column_name, CAST(0.0 AS DOUBLE) AS lower_bound, CAST(5.0 AS DOUBLE) AS upper_bound, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(score IS NOT NULL AND (isnan(score) OR score < 0.0 OR score > 5.0)) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'performance_reviews' AS table_name, 'score' AS column_name, CAST(0.0 AS DOUBLE) AS lower_bound, CAST(5.0 AS DOUBLE) AS upper_bound, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(score IS NOT NULL AND (isnan(score) OR score < 0.0 OR score > 5.0)) AS BIGINT) AS violations FROM performance_reviews
UNION ALL SELECT 'trainings' AS table_name, 'hours' AS column_name, CAST(0.0 AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(hours IS NOT NULL AND (isnan(hours) OR hours < 0.0)) AS BIGINT) AS violations FROM trainings)
SELECT *, violations = 0 AS passed FROM r
