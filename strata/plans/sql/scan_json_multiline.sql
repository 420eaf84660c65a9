SELECT employee_id, name, email, department_id, department, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, hire_date, score, is_active, termination_date, updated_at, landed_file, landed_at FROM hr_employees
