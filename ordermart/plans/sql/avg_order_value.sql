-- Mean revenue per stored line, rounded once, half away from zero, to cents.
WITH t AS (SELECT (sum(revenue) * 100)::HUGEINT AS c, count(*) AS n FROM fact_sales)
SELECT CASE WHEN n = 0 THEN NULL ELSE
       (sign(c) * ((2 * abs(c) + n) // (2 * n)))::DECIMAL(38,0) / 100 END::DECIMAL(22,2) AS avg_order_value
FROM t
