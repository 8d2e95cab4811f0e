-- Unit prices by category and calendar month, in report order.
SELECT *, row_number() OVER (ORDER BY month, round("sum", 2), category) AS row_no
FROM (
    SELECT category, CAST(month(day) AS INTEGER) AS month, @stats(price)
    FROM merged_sales WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
