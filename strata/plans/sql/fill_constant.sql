SELECT employee_id, name, email, department_id, department, salary, hire_date,
       CASE WHEN score IS NULL OR isnan(score) THEN 0.0 ELSE score END AS score,
       is_active, termination_date, updated_at, landed_file, landed_at
FROM hr_employees
