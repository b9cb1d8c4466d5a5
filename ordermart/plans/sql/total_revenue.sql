-- Revenue of every stored line.
SELECT sum(revenue)::DECIMAL(22,2) AS total_revenue FROM fact_sales
