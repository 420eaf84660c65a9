SELECT * FROM hr_employees
