WITH cur AS (SELECT * FROM hr_employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1),
pay AS (SELECT department_id, count(*) AS employees, sum(salary) AS payroll FROM cur
        WHERE is_active AND department_id IS NOT NULL AND salary > 0 AND NOT isnan(salary) GROUP BY department_id),
bud AS (SELECT department_id, sum(amount) AS budget FROM (SELECT DISTINCT * FROM budget_lines)
        WHERE fiscal_year = 2024 AND category = 'payroll' GROUP BY department_id)
SELECT coalesce(pay.department_id, bud.department_id) AS department_id, CAST(pay.employees AS BIGINT) AS employees, pay.payroll, bud.budget,
       CASE WHEN bud.budget IS NULL OR bud.budget = 0 THEN NULL ELSE pay.payroll / bud.budget END AS utilization
FROM pay FULL OUTER JOIN bud ON pay.department_id = bud.department_id
