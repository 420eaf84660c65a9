WITH 
lab AS (SELECT *, (CASE WHEN department IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(regexp_replace(department, '[\s\p{Z}]+', ' ', 'g')), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END) AS dept_label FROM hr_employees),
gm AS (SELECT dept_label, quantile_cont(salary, 0.5) AS gmed FROM lab WHERE salary IS NOT NULL AND NOT isnan(salary) GROUP BY dept_label),
om AS (SELECT quantile_cont(salary, 0.5) AS omed FROM lab WHERE salary IS NOT NULL AND NOT isnan(salary))
SELECT employee_id, name, email, department_id, lab.dept_label AS department,
       CASE WHEN salary IS NULL OR isnan(salary) THEN coalesce(gm.gmed, om.omed) ELSE salary END AS salary,
       hire_date, score, is_active, termination_date, updated_at, landed_file, landed_at
FROM lab LEFT JOIN gm ON lab.dept_label IS NOT DISTINCT FROM gm.dept_label, om
