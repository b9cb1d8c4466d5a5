-- Number of stored sales lines.
SELECT count(*) AS rows FROM fact_sales
