SELECT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at, landed_file, landed_at FROM hr_employees
