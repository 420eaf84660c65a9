WITH t AS (SELECT department_id, category, fiscal_year, sum(amount) AS amount FROM (SELECT DISTINCT * FROM budget_lines)
           WHERE fiscal_year BETWEEN 2019 AND 2024 GROUP BY ALL),
g AS (SELECT DISTINCT department_id, category FROM t),
grid AS (SELECT g.department_id, g.category, y.y AS fiscal_year, coalesce(t.amount, 0.0) AS amount
         FROM g, range(2019, 2025) y(y) LEFT JOIN t ON t.department_id = g.department_id AND t.category = g.category AND t.fiscal_year = y.y),
fit AS (SELECT department_id, category, regr_slope(amount, fiscal_year - 2019) AS slope, regr_intercept(amount, fiscal_year - 2019) AS intercept FROM grid GROUP BY ALL)
SELECT department_id, category, 2025 AS fiscal_year, intercept + slope * 6 AS forecast, slope, intercept FROM fit
