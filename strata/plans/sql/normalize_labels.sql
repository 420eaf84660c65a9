SELECT department, (CASE WHEN department IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(regexp_replace(department, '[\s\p{Z}]+', ' ', 'g')), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END) AS label, CAST(count(*) AS BIGINT) AS rows
FROM hr_employees GROUP BY department
