-- Unit prices by seller and category, in report order.
SELECT *, row_number() OVER (ORDER BY seller_name DESC, round("sum", 2) DESC, category) AS row_no
FROM (
    SELECT seller_name, category, @stats(price)
    FROM merged_sales WHERE seller_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
