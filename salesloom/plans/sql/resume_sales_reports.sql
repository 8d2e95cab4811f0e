-- The rows and prices in each output of a complete run.
WITH dated AS (SELECT * FROM merged_sales WHERE category IS NOT NULL AND day IS NOT NULL),
     credited AS (SELECT * FROM merged_sales WHERE category IS NOT NULL AND seller_name IS NOT NULL)
SELECT 'clean_order_lines' AS output_name, 1 AS finished_in_run, count(*) AS row_count, @sum(price) AS price_sum
FROM clean_order_lines
UNION ALL SELECT 'clean_products', 1, count(*), NULL FROM clean_products
UNION ALL SELECT 'clean_sellers', 1, count(*), NULL FROM clean_sellers
UNION ALL SELECT 'clean_sales_regions', 1, count(*), NULL FROM clean_sales_regions
UNION ALL SELECT 'Monthly_Report', 1, count(DISTINCT (category, month(day))), @sum(price) FROM dated
UNION ALL SELECT 'Detailed_Sellers_Report', 2, count(DISTINCT (seller_name, category)), @sum(price) FROM credited
UNION ALL SELECT 'Sellers_Report', 2, count(DISTINCT seller_name) + 1, @sum(price) FROM credited
