-- The first two joins of the chain.
SELECT l.*, s.* EXCLUDE (seller_id)
FROM lines_with_products l LEFT JOIN clean_sellers s ON l.seller_id IS NOT DISTINCT FROM s.seller_id
