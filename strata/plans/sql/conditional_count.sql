SELECT department_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(score >= 4.0 AND NOT isnan(score)) AS BIGINT) AS high_performers
FROM hr_employees GROUP BY department_id
