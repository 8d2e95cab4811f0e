-- The shop's tidied lines with their dates parsed.
SELECT s.* REPLACE (@month_first_day(s.sale_date) AS sale_date),
       s.sale_date IS NOT NULL AND @month_first_day(s.sale_date) IS NULL AS bad_date
FROM tidy_shop_exports s
