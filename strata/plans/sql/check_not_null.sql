WITH r AS (
SELECT 'employee_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(employee_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, true AS required FROM hr_employees
UNION ALL SELECT 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(name IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(email IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'department_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(department_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'department' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(department IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, true AS required FROM hr_employees
UNION ALL SELECT 'salary' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(salary IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(salary)) AS BIGINT) AS nans, true AS required FROM hr_employees
UNION ALL SELECT 'hire_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(hire_date IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, true AS required FROM hr_employees
UNION ALL SELECT 'score' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(score IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(score)) AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'is_active' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(is_active IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, true AS required FROM hr_employees
UNION ALL SELECT 'termination_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(termination_date IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'landed_file' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(landed_file IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees
UNION ALL SELECT 'landed_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(landed_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, false AS required FROM hr_employees)
SELECT column_name, rows, nulls, nans, required, (NOT required OR nulls + nans = 0) AS passed FROM r
