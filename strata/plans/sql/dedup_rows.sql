SELECT DISTINCT * FROM hr_employees
