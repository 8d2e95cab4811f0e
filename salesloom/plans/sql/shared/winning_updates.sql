-- Each product's latest update.
SELECT *, change_type IS NOT DISTINCT FROM 'delete' AS deleted, count(*) OVER (PARTITION BY product_id) AS update_count
FROM tidy_product_updates WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
