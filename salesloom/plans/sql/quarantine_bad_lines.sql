-- The cleaned lines that fail a check, with all their reasons.
SELECT * FROM (
    SELECT * EXCLUDE (day), list_filter([
        CASE WHEN order_id IS NULL THEN 'no_order' END,
        CASE WHEN product_id IS NULL THEN 'no_product'
             WHEN NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = l.product_id)
             THEN 'unknown_product' END,
        CASE WHEN quantity IS NULL THEN 'no_quantity' END,
        CASE WHEN price IS NULL THEN 'no_price' END,
        CASE WHEN sale_date IS NULL THEN 'no_date' WHEN day IS NULL THEN 'bad_date' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM dated_lines l
) WHERE len(reasons) > 0
