SELECT * FROM departments
