-- CSV keeps every cell of the order lines, except that empty text comes back null.
SELECT nullif(order_id, '') AS order_id, nullif(product_id, '') AS product_id, quantity, price,
       nullif(sale_date, '') AS sale_date
FROM order_lines
