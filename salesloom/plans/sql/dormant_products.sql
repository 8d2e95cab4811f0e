-- Listed products without a sale in the last 90 days of the data.
SELECT product_id, max(day) AS last_sale_date,
       CAST((SELECT max(day) FROM dated_lines) - max(day) AS INTEGER) AS idle_days, count(day) AS line_count
FROM (SELECT DISTINCT product_id FROM clean_products WHERE product_id IS NOT NULL)
LEFT JOIN dated_lines USING (product_id)
GROUP BY product_id HAVING count(day) = 0 OR max(day) <= (SELECT max(day) - 90 FROM dated_lines)
