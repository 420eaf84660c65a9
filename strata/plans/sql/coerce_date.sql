SELECT employee_id, name, email, department_id, department, salary, TRY_CAST(regexp_extract(regexp_replace(hire_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$', 1) AS DATE) AS hire_date, score,
       is_active, termination_date, updated_at, landed_file, landed_at
FROM hr_employees
