-- The shop's lines joined to the catalog and the directory on the ids alone.
SELECT x.order_id, x.product_id, x.category AS category_x, x.seller_name AS seller_name_x, x.price,
       p.product_name, p.category AS category_y, p.seller_id, s.seller_name AS seller_name_y, s.region_name
FROM clean_shop_exports x
LEFT JOIN clean_products p ON x.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN clean_sellers s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
