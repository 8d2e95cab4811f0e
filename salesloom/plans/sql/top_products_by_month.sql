-- The five products with the most revenue in each category and month.
SELECT category, year, month, CAST(row_number() OVER (peers ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_no,
       product_id, units, revenue, round(sum(unrounded) OVER peers, 2) AS category_revenue
FROM (
    SELECT category, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, product_id,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           @cents(price * quantity) AS revenue, @sum(price * quantity) AS unrounded
    FROM lines_with_products WHERE product_id IS NOT NULL AND category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
WINDOW peers AS (PARTITION BY category, year, month) QUALIFY rank_no <= 5
