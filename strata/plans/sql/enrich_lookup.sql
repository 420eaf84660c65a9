SELECT e.*, d.name AS department_name, d.manager AS department_manager
FROM hr_employees e LEFT JOIN departments d ON e.department_id = d.department_id
