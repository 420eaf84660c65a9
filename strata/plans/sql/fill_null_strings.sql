SELECT employee_id, coalesce(name, 'N/A') AS name, coalesce(email, 'N/A') AS email, department_id,
       coalesce(department, 'N/A') AS department, salary, coalesce(hire_date, 'N/A') AS hire_date, score,
       is_active, termination_date, updated_at, coalesce(landed_file, 'N/A') AS landed_file, landed_at
FROM hr_employees
