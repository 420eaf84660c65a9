WITH p AS (SELECT response_id, fetched_at, json_extract(body, '$.data') AS arr FROM api_responses
           WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
u AS (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM p),
o AS (SELECT *, json_extract(arr, '$[' || i || ']') AS o FROM u),
a AS (
  SELECT CAST(json_extract(o, '$.employeeId') AS BIGINT) AS employee_id, fetched_at, lower(trim(json_extract_string(o, '$.contact.email'))) AS email,
         CAST(json_extract(o, '$.department.id') AS BIGINT) AS dept,
         CASE WHEN json_type(o, '$.salary') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(o, '$.salary') AS DOUBLE)
              WHEN regexp_matches(trim(json_extract_string(o, '$.salary')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(json_extract_string(o, '$.salary')) AS DOUBLE) END AS salary
  FROM o WHERE json_type(o, '$.employeeId') IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY fetched_at DESC, response_id DESC, i DESC) = 1),
h AS (SELECT a.employee_id, lower(trim(hr.email)) AS email, hr.department_id AS dept, CASE WHEN NOT isnan(hr.salary) THEN hr.salary END AS salary
      FROM a JOIN hr_employees hr ON a.employee_id = hr.employee_id AND hr.updated_at <= a.fetched_at
      QUALIFY rank() OVER (PARTITION BY a.employee_id ORDER BY hr.updated_at DESC) = 1),
m AS (SELECT a.employee_id, bool_or(a.email = h.email) AS email_match, bool_or(a.dept = h.dept) AS department_match, bool_or(a.salary = h.salary) AS salary_match
      FROM a LEFT JOIN h ON a.employee_id = h.employee_id GROUP BY 1),
e AS (SELECT DISTINCT employee_id FROM hr_employees)
SELECT coalesce(e.employee_id, m.employee_id) AS employee_id, e.employee_id IS NOT NULL AS in_extract, m.employee_id IS NOT NULL AS in_api, email_match, department_match, salary_match
FROM e FULL JOIN m ON e.employee_id = m.employee_id
