-- Products ranked five or better by revenue.
WITH g AS (
    SELECT f.product_id, p.product_title, p.category,
           count(DISTINCT f.order_id) AS times_ordered,
           sum(f.quantity)::BIGINT AS total_units_sold,
           sum(f.revenue)::DECIMAL(22,2) AS total_revenue,
           sum(f.unit_price)::DOUBLE / count(f.unit_price) AS avg_sale_price
    FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.created_at IS NOT NULL
    GROUP BY f.product_id, p.product_title, p.category
), t AS (SELECT (sum(total_revenue) * 100)::HUGEINT AS total_cents FROM g),
perf AS (
    SELECT g.*,
           rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS revenue_rank,
           rank() OVER (PARTITION BY category ORDER BY total_revenue DESC)::INTEGER AS category_rank,
           CASE WHEN t.total_cents = 0 THEN NULL ELSE
             (sign((total_revenue * 100)::HUGEINT) * sign(t.total_cents)
              * ((2 * abs((total_revenue * 100)::HUGEINT) * 10000 + abs(t.total_cents))
                 // (2 * abs(t.total_cents))))::DECIMAL(38,0) / 100 END::DECIMAL(7,2) AS pct_of_total_revenue
    FROM g, t
)
SELECT * FROM perf WHERE revenue_rank <= 5 ORDER BY revenue_rank, product_id
