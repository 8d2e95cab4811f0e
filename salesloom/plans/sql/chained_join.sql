-- The live feed's cleaned events with all three lookups.
SELECT f.*, p.* EXCLUDE (product_id), s.* EXCLUDE (seller_id), r.manager
FROM clean_sale_feed f
LEFT JOIN clean_products p ON f.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN clean_sellers s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
LEFT JOIN clean_sales_regions r ON s.region_name IS NOT DISTINCT FROM r.region_name
