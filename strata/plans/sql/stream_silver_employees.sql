WITH r AS (SELECT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at, min(landed_at) AS landed_at FROM hr_employees GROUP BY ALL)
SELECT r.employee_id, r.name, r.email, r.department_id, r.department, r.salary, TRY_CAST(regexp_extract(regexp_replace(r.hire_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$', 1) AS DATE) AS hire_date, r.score, r.is_active,
       r.termination_date, r.updated_at, r.landed_at, d.name AS department_name, d.manager AS department_manager
FROM r LEFT JOIN departments d ON r.department_id = d.department_id
