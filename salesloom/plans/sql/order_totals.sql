-- One row per order.
SELECT order_id, min(day) AS order_date, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, @cents(price * quantity) AS revenue,
       count(*) FILTER (price IS NULL OR quantity IS NULL) AS incomplete_lines
FROM dated_lines WHERE order_id IS NOT NULL GROUP BY ALL
