SELECT * FROM departments UNION ALL SELECT * FROM departments
