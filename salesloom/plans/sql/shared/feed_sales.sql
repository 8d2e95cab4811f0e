-- Each sale of the live feed once, with the time at which it first arrived.
SELECT order_id, product_id, quantity, price, sold_at, min(received_at) AS arrived_at
FROM tidy_sale_feed
WHERE coalesce(order_id, product_id) IS NOT NULL OR coalesce(quantity, price) IS NOT NULL OR sold_at IS NOT NULL
GROUP BY ALL
