-- Distinct orders of every stored line.
SELECT count(DISTINCT order_id) AS total_orders FROM fact_sales
