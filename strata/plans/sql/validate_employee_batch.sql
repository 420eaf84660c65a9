WITH k AS (SELECT employee_id, updated_at, count(*) AS occ FROM hr_employees GROUP BY ALL),
r AS (
  SELECT 'not_null' AS rule, 'employee_id' AS column_name, count_if(employee_id IS NULL) AS v FROM hr_employees
  UNION ALL SELECT 'not_null', 'department', count_if(department IS NULL) FROM hr_employees
  UNION ALL SELECT 'not_null', 'salary', count_if(salary IS NULL OR isnan(salary)) FROM hr_employees
  UNION ALL SELECT 'not_null', 'hire_date', count_if(hire_date IS NULL) FROM hr_employees
  UNION ALL SELECT 'not_null', 'is_active', count_if(is_active IS NULL) FROM hr_employees
  UNION ALL SELECT 'range', 'salary', count_if(salary IS NOT NULL AND NOT isnan(salary) AND salary < 0) FROM hr_employees
  UNION ALL SELECT 'range', 'score', count_if(score IS NOT NULL AND NOT isnan(score) AND (score < 0 OR score > 5)) FROM hr_employees
  UNION ALL SELECT 'unique', 'employee_id,updated_at', coalesce(sum(occ) FILTER (WHERE occ > 1), 0) FROM k)
SELECT rule, column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM r
