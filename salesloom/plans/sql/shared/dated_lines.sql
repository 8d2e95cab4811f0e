-- The cleaned order lines with the day that their date names.
SELECT *, @iso_day(sale_date) AS day FROM clean_order_lines
