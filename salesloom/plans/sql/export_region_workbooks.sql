-- What each region's workbooks hold. How many files there are depends on the partitioning.
SELECT region_name, count(DISTINCT (seller_name, product_id)) AS row_count, @stats(price)
FROM lines_with_sellers
WHERE region_name IS NOT NULL AND seller_name IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
