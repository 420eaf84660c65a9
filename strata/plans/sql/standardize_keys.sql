SELECT employee_id, updated_at, department,
       'E' || CASE WHEN length(CAST(employee_id AS VARCHAR)) >= 12 THEN CAST(employee_id AS VARCHAR) ELSE lpad(CAST(employee_id AS VARCHAR), 12, '0') END AS employee_key,
       regexp_replace(regexp_replace(upper(department), '[^\p{L}\p{Nd}]+', '_', 'g'), '^_+|_+$', '', 'g') AS department_key
FROM hr_employees
