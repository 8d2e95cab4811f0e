-- The shop's monthly report, once for each format.
SELECT unnest(['csv', 'xlsx']) AS format, * FROM (
    SELECT category, CAST(month(day) AS INTEGER) AS month, @stats(price)
    FROM shop_lines WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
