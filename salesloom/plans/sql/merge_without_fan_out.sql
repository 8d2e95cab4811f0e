-- The chain over lookups that keep their most complete row per key.
WITH one_product AS (
    SELECT DISTINCT ON (product_id) * FROM clean_products
    ORDER BY list_count([product_name, category, seller_id]) DESC, product_name, category, seller_id
), one_seller AS (
    SELECT DISTINCT ON (seller_id) * FROM clean_sellers
    ORDER BY list_count([seller_name, region_name]) DESC, seller_name, region_name
), one_region AS (
    SELECT region_name, min(manager) AS manager FROM clean_sales_regions GROUP BY ALL
)
SELECT * FROM clean_order_lines
LEFT JOIN one_product USING (product_id)
LEFT JOIN one_seller USING (seller_id)
LEFT JOIN one_region USING (region_name)
