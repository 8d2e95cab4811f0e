-- The order lines that hold a value.
SELECT * FROM (
    SELECT CASE WHEN NOT @is_mark(order_id) THEN order_id END AS order_id,
           CASE WHEN NOT @is_mark(product_id) THEN product_id END AS product_id, quantity,
           CASE WHEN NOT isnan(price) THEN price END AS price,
           CASE WHEN NOT @is_mark(sale_date) THEN sale_date END AS sale_date
    FROM order_lines
) WHERE coalesce(order_id, product_id, sale_date) IS NOT NULL OR coalesce(quantity, price) IS NOT NULL
