WITH a AS (SELECT review_id, comments AS c0, regexp_replace(comments, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g') AS c1 FROM performance_reviews),
b AS (SELECT *, regexp_replace(c1, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}', '[CPF]', 'g') AS c2 FROM a),
c AS (SELECT *, regexp_replace(c2, '\+55 ?(\([0-9]{2}\) )?[0-9]{4,5}-[0-9]{4}', '[PHONE]', 'g') AS c3 FROM b)
SELECT review_id, c3 AS comments_redacted,
       CAST(coalesce(len(regexp_extract_all(c0, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) + len(regexp_extract_all(c1, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}')) + len(regexp_extract_all(c2, '\+55 ?(\([0-9]{2}\) )?[0-9]{4,5}-[0-9]{4}')), 0) AS INTEGER) AS pii_found
FROM c
