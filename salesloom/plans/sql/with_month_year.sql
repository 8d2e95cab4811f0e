-- The tidied order lines with their month and year.
SELECT *, CAST(month(sale_date) AS INTEGER) AS "Month", CAST(year(sale_date) AS INTEGER) AS "Year"
FROM (SELECT * REPLACE (@iso_day(sale_date) AS sale_date) FROM tidy_order_lines)
