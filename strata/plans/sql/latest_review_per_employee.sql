WITH r AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC NULLS LAST, review_id DESC) AS rn,
                  count(*) OVER (PARTITION BY employee_id) AS review_count
           FROM performance_reviews WHERE employee_id IS NOT NULL)
SELECT employee_id, review_id, review_date, score, CAST(review_count AS BIGINT) AS review_count FROM r WHERE rn = 1
