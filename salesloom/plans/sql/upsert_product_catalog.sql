-- The stored catalog after its change log.
SELECT *, CAST(NULL AS BIGINT) AS update_id FROM clean_products ANTI JOIN winning_updates USING (product_id)
UNION ALL
SELECT product_id, product_name, category, seller_id, update_id FROM winning_updates WHERE NOT deleted
