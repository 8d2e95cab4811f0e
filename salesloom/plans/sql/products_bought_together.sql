-- Pairs of products that share at least three orders.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM tidy_order_lines)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT *, orders_both * (SELECT count(DISTINCT order_id) FROM held) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
           a.product_orders AS orders_a, b.product_orders AS orders_b
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
