SELECT department_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(CAST(min((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min_salary, CAST(round(CAST(max((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_salary,
       CAST(round(CAST(max((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) - CAST(round(CAST(min((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS salary_range,
       CAST(count_if(score >= 4.0 AND NOT isnan(score)) AS BIGINT) AS high_performers,
       (CASE WHEN count(*) = 0 THEN NULL ELSE CAST(round(CAST(100.0 * count_if(score >= 4.0 AND NOT isnan(score)) / count(*) AS DECIMAL(38,10)), 1) AS DOUBLE) END) AS high_performer_pct
FROM hr_employees GROUP BY department_id
