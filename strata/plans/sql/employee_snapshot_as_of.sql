SELECT employee_id, name, email, department_id, department, salary, hire_date, score, is_active, termination_date, updated_at, landed_file, landed_at FROM hr_employees WHERE landed_at <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, landed_at DESC, landed_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, department_id DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, score DESC NULLS LAST, is_active DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
