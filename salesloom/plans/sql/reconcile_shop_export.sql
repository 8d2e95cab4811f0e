-- The book and the shop side by side, for the orders that both hold.
WITH book AS (
    SELECT order_id, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS book_units,
           @cents(price * quantity) AS book_revenue
    FROM clean_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), shop AS (
    SELECT order_id, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS shop_units,
           @cents(price * quantity) AS shop_revenue
    FROM shop_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, product_id, book_units, shop_units, book_revenue, shop_revenue,
       CASE WHEN shop_units IS NULL THEN 'only_book'
            WHEN book_units IS NULL THEN 'only_shop'
            WHEN book_units != shop_units THEN 'units_differ'
            WHEN book_revenue != shop_revenue THEN 'revenue_differs'
            ELSE 'same' END AS status
FROM book FULL JOIN shop USING (order_id, product_id)
WHERE order_id IN (SELECT order_id FROM book INTERSECT SELECT order_id FROM shop)
