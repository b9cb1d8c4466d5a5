-- Per stored product: lines, mean sale price, extremes, and lines below or above the list price.
SELECT f.product_id, p.product_title, p.price AS list_price, count(*) AS lines,
       sum(f.unit_price)::DOUBLE / count(*) AS avg_unit_price,
       min(f.unit_price) AS min_unit_price, max(f.unit_price) AS max_unit_price,
       count(*) FILTER (WHERE f.unit_price < p.price) AS below_list_lines,
       count(*) FILTER (WHERE f.unit_price > p.price) AS above_list_lines
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id, p.product_title, p.price
ORDER BY f.product_id
