-- Three channels by month, with the lines that the order book also holds counted apart.
WITH others AS (
    SELECT 'shop' AS channel, order_id, product_id, quantity, price, day FROM shop_lines
    UNION ALL
    SELECT 'feed', order_id, product_id, quantity, price, CAST(sold_at AS DATE) FROM feed_sales
), combined AS (
    SELECT o.*, EXISTS (
        SELECT 1 FROM dated_lines b WHERE b.order_id = o.order_id AND b.product_id = o.product_id
    ) AS overlap FROM others o
    UNION ALL
    SELECT 'orders', order_id, product_id, quantity, price, day, false FROM dated_lines
)
SELECT channel, @period(day) AS period,
       count(*) FILTER (NOT overlap) AS line_count, count(*) FILTER (overlap) AS overlap_lines,
       CAST(coalesce(sum(quantity) FILTER (NOT overlap), 0) AS BIGINT) AS units,
       @cents(CASE WHEN NOT overlap THEN price * quantity END) AS revenue
FROM combined GROUP BY ALL
