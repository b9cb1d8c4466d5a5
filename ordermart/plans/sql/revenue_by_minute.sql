-- Revenue per UTC minute of load time, oldest first.
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS time, sum(revenue)::DECIMAL(22,2) AS revenue
FROM fact_sales GROUP BY 1 ORDER BY 1 NULLS LAST
