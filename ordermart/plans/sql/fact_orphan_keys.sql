-- Stored sales lines whose non-null user, product or date key has no dimension row.
SELECT sale_id, 'user_id' AS key_column, user_id AS key_value FROM fact_sales
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_user)
UNION ALL
SELECT sale_id, 'product_id', product_id FROM fact_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL
SELECT sale_id, 'date_id', date_id FROM fact_sales
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)
