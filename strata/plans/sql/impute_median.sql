WITH m AS (SELECT (SELECT quantile_disc(department_id, 0.5) FROM hr_employees WHERE department_id IS NOT NULL) AS dm,
                  (SELECT quantile_disc(salary, 0.5) FROM hr_employees WHERE salary IS NOT NULL AND NOT isnan(salary)) AS sm,
                  (SELECT quantile_disc(score, 0.5) FROM hr_employees WHERE score IS NOT NULL AND NOT isnan(score)) AS cm)
SELECT employee_id, name, email, CAST(coalesce(department_id, m.dm) AS INTEGER) AS department_id, department,
       CASE WHEN salary IS NULL OR isnan(salary) THEN m.sm ELSE salary END AS salary,
       hire_date,
       CASE WHEN score IS NULL OR isnan(score) THEN m.cm ELSE score END AS score,
       is_active, termination_date, updated_at, landed_file, landed_at
FROM hr_employees, m
