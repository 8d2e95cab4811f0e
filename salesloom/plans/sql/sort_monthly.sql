-- The shop's monthly report by year, in report order.
SELECT *, row_number() OVER (ORDER BY year, month, round("sum", 2), category) AS row_no
FROM (
    SELECT category, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, @stats(price)
    FROM shop_lines WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
