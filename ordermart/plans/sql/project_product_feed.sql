-- Product documents as typed rows; price from its shortest text, rounded half away from zero.
SELECT id AS product_id, title AS product_title, category,
       TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, fetched_at
FROM product_feed
