-- Per calendar day of loaded lines: orders, customers, units, revenue, line statistics.
SELECT d.full_date, d.year, d.month, d.quarter,
       count(DISTINCT f.order_id) AS total_orders,
       count(DISTINCT f.user_id) AS unique_customers,
       sum(f.quantity)::BIGINT AS total_items_sold,
       sum(f.revenue)::DECIMAL(22,2) AS total_revenue,
       sum(f.revenue)::DOUBLE / count(*) AS avg_order_value,
       max(f.revenue) AS max_order_value,
       min(f.revenue) AS min_order_value
FROM fact_sales f LEFT JOIN dim_date d ON f.date_id = d.date_id
WHERE f.created_at IS NOT NULL
GROUP BY d.full_date, d.year, d.month, d.quarter
ORDER BY d.full_date DESC NULLS FIRST
