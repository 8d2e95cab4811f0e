-- Each cleaned sale with its total, date, month and year.
SELECT order_id, product_id, quantity, price, price * quantity AS total, day AS sale_date,
       CAST(month(day) AS INTEGER) AS month, CAST(year(day) AS INTEGER) AS year,
       l.sale_date IS NOT NULL AND day IS NULL AS bad_date
FROM dated_lines l
