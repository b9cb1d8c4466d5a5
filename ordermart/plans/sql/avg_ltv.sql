-- Mean lifetime value, rounded once to cents.
WITH ltv AS (
    SELECT f.user_id, u.username, u.email,
           count(DISTINCT f.order_id) AS lifetime_orders,
           sum(f.revenue)::DECIMAL(22,2) AS lifetime_value,
           sum(f.revenue)::DOUBLE / count(*) AS avg_order_value,
           sum(f.quantity)::BIGINT AS total_items_purchased,
           min(f.created_at) AS first_order_date,
           max(f.created_at) AS last_order_date,
           ((epoch_us(max(f.created_at)) - epoch_us(min(f.created_at))) // 86400000000)::INTEGER AS customer_tenure_days,
           CASE WHEN count(DISTINCT f.order_id) >= 20 THEN 'VIP'
                WHEN count(DISTINCT f.order_id) >= 10 THEN 'Regular' ELSE 'Casual' END AS customer_segment
    FROM fact_sales f LEFT JOIN dim_user u ON f.user_id = u.user_id
    WHERE f.created_at IS NOT NULL
    GROUP BY f.user_id, u.username, u.email
),
t AS (SELECT (sum(lifetime_value) * 100)::HUGEINT AS c, count(*) AS n FROM ltv)
SELECT CASE WHEN n = 0 THEN NULL ELSE (sign(c) * ((2 * abs(c) + n) // (2 * n)))::DECIMAL(38,0) / 100 END::DECIMAL(22,2) AS avg_ltv FROM t
