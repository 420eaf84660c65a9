SELECT CAST(employee_id AS INTEGER) AS employee_id, nullif(name, '') AS name, nullif(email, '') AS email, department_id, nullif(department, '') AS department,
       salary, nullif(hire_date, '') AS hire_date, score, is_active, termination_date, updated_at, nullif(landed_file, '') AS landed_file, landed_at
FROM hr_employees
