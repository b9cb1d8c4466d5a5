-- Invalid product documents with the first reason that applies.
SELECT id, title, fetched_at, reason FROM (
    SELECT id, title, fetched_at,
           CASE WHEN id IS NULL THEN 'missing_id'
                WHEN title IS NULL OR category IS NULL OR price IS NULL THEN 'missing_field'
                WHEN length(title) > 255 OR length(category) > 100 THEN 'too_long'
                WHEN TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) IS NULL THEN 'bad_price'
           END AS reason
    FROM product_feed)
WHERE reason IS NOT NULL
