-- The catalog with its sellers and their managers.
SELECT p.*, s.* EXCLUDE (seller_id), r.manager
FROM clean_products p
LEFT JOIN clean_sellers s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
LEFT JOIN clean_sales_regions r ON s.region_name IS NOT DISTINCT FROM r.region_name
