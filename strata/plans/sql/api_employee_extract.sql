WITH p AS (SELECT response_id, body, json_extract(body, '$.data') AS arr FROM api_responses
           WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
u AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY body ORDER BY response_id) = 1),
e AS (SELECT response_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM u WHERE json_array_length(arr) > 0)
SELECT response_id, CAST(i AS INTEGER) AS position,
       CAST(json_extract(arr, '$[' || i || '].employeeId') AS BIGINT) AS employee_id,
       json_extract_string(arr, '$[' || i || '].fullName') AS full_name,
       json_extract_string(arr, '$[' || i || '].contact.email') AS email,
       CAST(json_extract(arr, '$[' || i || '].contact.phones') AS VARCHAR[]) AS phones,
       CAST(json_extract(arr, '$[' || i || '].department.id') AS INTEGER) AS department_id,
       json_extract_string(arr, '$[' || i || '].department.name') AS department_name,
       CASE WHEN json_type(arr, '$[' || i || '].salary') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(arr, '$[' || i || '].salary') AS DOUBLE)
            WHEN json_type(arr, '$[' || i || '].salary') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(arr, '$[' || i || '].salary')), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN CAST(trim(json_extract_string(arr, '$[' || i || '].salary')) AS DOUBLE) END AS salary,
       CASE WHEN regexp_matches(json_extract_string(arr, '$[' || i || '].hireDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string(arr, '$[' || i || '].hireDate') AS DATE) END AS hire_date,
       CAST(json_extract(arr, '$[' || i || '].active') AS BOOLEAN) AS is_active,
       CAST(json_extract(arr, '$[' || i || '].skills') AS VARCHAR[]) AS skills
FROM e
