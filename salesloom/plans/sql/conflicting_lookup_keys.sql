-- Lookup keys held by several cleaned rows. Wrapping a value in a list makes its null count as distinct.
WITH repeated (lookup_name, key_value, row_count, differing) AS (
    SELECT 'products', product_id, count(*), [
        CASE WHEN count(DISTINCT [product_name]) > 1 THEN 'product_name' END,
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [seller_id]) > 1 THEN 'seller_id' END
    ] FROM clean_products GROUP BY product_id
    UNION ALL SELECT 'sellers', seller_id, count(*), [
        CASE WHEN count(DISTINCT [seller_name]) > 1 THEN 'seller_name' END,
        CASE WHEN count(DISTINCT [region_name]) > 1 THEN 'region_name' END
    ] FROM clean_sellers GROUP BY seller_id
    UNION ALL SELECT 'sales_regions', region_name, count(*), [
        CASE WHEN count(DISTINCT [manager]) > 1 THEN 'manager' END
    ] FROM clean_sales_regions GROUP BY region_name
), uses (lookup_name, key_value, referring_rows) AS (
    SELECT 'products', product_id, count(*) FROM clean_order_lines GROUP BY product_id
    UNION ALL SELECT 'sellers', seller_id, count(*) FROM clean_products GROUP BY seller_id
    UNION ALL SELECT 'sales_regions', region_name, count(*) FROM clean_sellers GROUP BY region_name
)
SELECT lookup_name, key_value, row_count, list_filter(differing, lambda name: name IS NOT NULL) AS differing_columns,
       coalesce(referring_rows, 0) AS referring_rows
FROM repeated LEFT JOIN uses USING (lookup_name, key_value) WHERE key_value IS NOT NULL AND row_count > 1
