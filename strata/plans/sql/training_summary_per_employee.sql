SELECT employee_id, CAST(count(*) AS BIGINT) AS trainings, CAST(count(completion_date) AS BIGINT) AS completed,
       sum(hours) AS total_hours,
       CAST(count(DISTINCT lower(regexp_replace(trim(regexp_replace(course_name, '[\s\p{Z}]+', ' ', 'g')), '\.$', ''))) AS BIGINT) AS courses
FROM trainings WHERE employee_id IS NOT NULL GROUP BY employee_id
