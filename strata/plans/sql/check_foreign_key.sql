SELECT 'hr_employees' AS child_table, 'department_id' AS child_column, CAST(department_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM hr_employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL) GROUP BY department_id
UNION ALL
SELECT 'performance_reviews', 'employee_id', employee_id, CAST(count(*) AS BIGINT)
FROM performance_reviews WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM hr_employees) GROUP BY employee_id
UNION ALL
SELECT 'performance_reviews', 'reviewer_id', reviewer_id, CAST(count(*) AS BIGINT)
FROM performance_reviews WHERE reviewer_id IS NOT NULL AND reviewer_id NOT IN (SELECT employee_id FROM hr_employees) GROUP BY reviewer_id
UNION ALL
SELECT 'trainings', 'employee_id', employee_id, CAST(count(*) AS BIGINT)
FROM trainings WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM hr_employees) GROUP BY employee_id
