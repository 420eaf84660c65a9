WITH names AS (SELECT lower(trim(regexp_replace(name, '[\s\p{Z}]+', ' ', 'g'))) AS k, min(department_id) AS resolved_id FROM departments GROUP BY 1),
e AS (SELECT department, department_id, lower(trim(regexp_replace(department, '[\s\p{Z}]+', ' ', 'g'))) AS k FROM hr_employees)
SELECT e.department, any_value(names.resolved_id) AS resolved_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(e.department_id IS NOT NULL AND names.resolved_id IS NOT NULL AND e.department_id <> names.resolved_id) AS BIGINT) AS mismatched
FROM e LEFT JOIN names ON e.k = names.k
GROUP BY e.department
