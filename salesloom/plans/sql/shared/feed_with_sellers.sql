-- The live sales with their products and sellers.
SELECT f.*, p.category, s.seller_name, s.region_name
FROM feed_sales f
LEFT JOIN clean_products p ON f.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN clean_sellers s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
