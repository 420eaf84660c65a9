WITH l AS (SELECT DISTINCT * FROM budget_lines),
c AS (SELECT department_id, fiscal_year, category,
             CASE trim(currency) WHEN 'BRL' THEN 'BRL' WHEN 'brl' THEN 'BRL' WHEN 'R$' THEN 'BRL' ELSE upper(trim(currency)) END AS currency, amount FROM l)
SELECT department_id, fiscal_year, category, currency, CAST(count(*) AS BIGINT) AS lines, sum(amount) AS amount,
       CAST(count_if(amount < 0) AS BIGINT) AS adjustments, coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS adjustment_amount
FROM c GROUP BY ALL
