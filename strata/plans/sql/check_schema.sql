WITH expected(column_name, expected_type, pos) AS (VALUES
  ('employee_id', 'bigint', 1), ('name', 'string', 2), ('email', 'string', 3), ('department_id', 'int', 4),
  ('department', 'string', 5), ('salary', 'double', 6), ('hire_date', 'date', 7), ('score', 'double', 8),
  ('is_active', 'boolean', 9), ('termination_date', 'date', 10), ('updated_at', 'timestamp', 11)),
actual AS (
  SELECT column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
              WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE hr_employees))
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN e.expected_type IS NULL THEN 'extra'
            WHEN a.actual_type = e.expected_type THEN 'ok' ELSE 'mistyped' END AS status
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name
