SELECT employee_id,
       CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(name, ' '), lambda w: CASE WHEN length(w) = 0 THEN '' ELSE substring(w, 1, 1) || repeat('*', length(w) - 1) END), ' ') END AS name,
       CASE WHEN email IS NULL THEN NULL ELSE sha256('hr-2024' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) END AS email,
       department_id, department,
       CASE WHEN salary IS NULL OR isnan(salary) THEN salary ELSE floor(salary / 10000.0) * 10000.0 END AS salary,
       hire_date, score, is_active, termination_date, updated_at, landed_file, landed_at
FROM hr_employees
