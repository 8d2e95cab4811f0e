-- The detailed sellers report with retired ids replaced by their successors.
SELECT seller_name, category, @stats(price), count(price) FILTER (current_product_id IS NOT NULL) AS renamed_count
FROM clean_order_lines l
LEFT JOIN rename_ends r ON l.product_id = r.old_product_id
LEFT JOIN clean_products p ON coalesce(r.current_product_id, l.product_id) IS NOT DISTINCT FROM p.product_id
LEFT JOIN clean_sellers s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
WHERE seller_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
