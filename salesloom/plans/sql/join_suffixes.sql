-- Each update beside the catalog's row for its product.
SELECT update_id, u.product_id, change_type,
       u.product_name AS product_name_x, u.category AS category_x, u.seller_id AS seller_id_x, changed_at,
       p.product_name AS product_name_y, p.category AS category_y, p.seller_id AS seller_id_y
FROM tidy_product_updates u LEFT JOIN clean_products p ON u.product_id IS NOT DISTINCT FROM p.product_id
