SELECT employee_id, name, email, department_id, department, salary, hire_date, score,
       CASE WHEN landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN NULL ELSE is_active END AS is_active,
       CASE WHEN landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN NULL ELSE termination_date END AS termination_date,
       updated_at, landed_file, landed_at
FROM hr_employees
