-- The monthly figures made from scratch, before and after the corrections.
WITH sales AS (
    SELECT product_id, day, price AS old_price, NULL AS new_price FROM dated_lines
    UNION ALL
    SELECT product_id, @iso_day(sale_date), NULL, price FROM corrected_lines
)
SELECT category, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       @sum(old_price) AS old_sum, count(old_price) AS old_count, max(old_price) AS old_max,
       @sum(new_price) AS new_sum, count(new_price) AS new_count, max(new_price) AS new_max
FROM sales s JOIN clean_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
