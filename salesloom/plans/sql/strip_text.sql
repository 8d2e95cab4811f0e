-- The order lines with their text stripped.
SELECT @strip(order_id) AS order_id, @strip(product_id) AS product_id, quantity, price, @strip(sale_date) AS sale_date
FROM order_lines
