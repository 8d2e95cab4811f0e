-- The cleaned order lines after the latest correction of each order and product.
WITH winners AS (
    SELECT * FROM tidy_order_corrections
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS correction_id FROM clean_order_lines ANTI JOIN winners USING (order_id, product_id)
UNION ALL
SELECT order_id, product_id, quantity, price, sale_date, correction_id
FROM winners WHERE change_type IS DISTINCT FROM 'delete'
