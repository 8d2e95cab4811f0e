-- Each product's latest state.
SELECT product_id, CASE WHEN NOT deleted THEN product_name END AS product_name,
       CASE WHEN NOT deleted THEN category END AS category, CASE WHEN NOT deleted THEN seller_id END AS seller_id,
       deleted, update_id, changed_at, update_count
FROM winning_updates
