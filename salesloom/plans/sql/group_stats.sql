-- Unit prices by product and year.
SELECT product_id, CAST(year(day) AS INTEGER) AS year, @stats(price)
FROM dated_lines WHERE product_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
