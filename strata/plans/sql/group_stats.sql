SELECT department_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(CAST(avg((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_salary, CAST(round(CAST(min((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min_salary,
       CAST(round(CAST(max((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_salary, CAST(round(CAST(stddev_samp((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS stddev_salary,
       CAST(round(CAST(avg((CASE WHEN isnan(score) THEN NULL ELSE score END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_score
FROM hr_employees GROUP BY department_id
