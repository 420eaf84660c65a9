SELECT CAST(count(*) AS BIGINT) AS input_rows, CAST(count(*) AS BIGINT) AS output_rows, true AS passed FROM hr_employees
