-- Runs of an order's sales that are at most 30 minutes apart.
WITH gaps AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY order_id ORDER BY sold_at) + INTERVAL 30 MINUTES AS opens
    FROM feed_sales WHERE order_id IS NOT NULL AND sold_at IS NOT NULL
)
SELECT order_id, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS line_count,
       @cents(price * quantity) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY sold_at) AS session_no FROM gaps)
GROUP BY order_id, session_no
