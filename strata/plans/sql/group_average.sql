WITH a AS (SELECT department_id, avg((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS dept_avg_salary FROM hr_employees GROUP BY department_id)
SELECT e.employee_id, e.department_id, e.salary, e.updated_at, e.landed_at, a.dept_avg_salary
FROM hr_employees e LEFT JOIN a ON e.department_id IS NOT DISTINCT FROM a.department_id
