-- Merged sales without a category or a seller, by their first cause.
SELECT CASE WHEN l.product_id IS NULL THEN 'no_product_id'
            WHEN p.found IS NULL THEN 'unknown_product'
            WHEN p.category IS NULL THEN 'no_category'
            WHEN p.seller_id IS NULL THEN 'no_seller_id'
            WHEN s.found IS NULL THEN 'unknown_seller'
            ELSE 'no_seller_name' END AS cause,
       l.product_id, count(*) AS line_count, @cents(price) AS lost_sum
FROM clean_order_lines l
LEFT JOIN (SELECT *, true AS found FROM clean_products) p ON l.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN (SELECT *, true AS found FROM clean_sellers) s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
WHERE p.category IS NULL OR s.seller_name IS NULL
GROUP BY ALL
