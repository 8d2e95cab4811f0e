-- A star join: each catalog update with the seller it names and with the catalog's rows of its product.
SELECT u.update_id, u.product_id, u.change_type, u.product_name AS product_name_x, u.category AS category_x,
       u.seller_id AS seller_id_x, u.changed_at, s.seller_name, s.region_name,
       p.product_name AS product_name_y, p.category AS category_y, p.seller_id AS seller_id_y
FROM tidy_product_updates u
LEFT JOIN clean_sellers s ON u.seller_id = s.seller_id
LEFT JOIN clean_products p ON u.product_id = p.product_id
