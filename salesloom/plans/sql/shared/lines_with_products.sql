-- The first join of the chain.
SELECT l.*, p.* EXCLUDE (product_id)
FROM dated_lines l LEFT JOIN clean_products p ON l.product_id IS NOT DISTINCT FROM p.product_id
