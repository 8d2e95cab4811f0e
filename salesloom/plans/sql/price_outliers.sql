-- Lines priced more than five times above or below their product's median.
SELECT * FROM clean_order_lines JOIN (
    SELECT product_id, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price,
           len(prices) AS priced_lines
    FROM (SELECT product_id, list(price ORDER BY price) AS prices FROM clean_order_lines WHERE price > 0 GROUP BY ALL)
) USING (product_id)
WHERE priced_lines >= 5 AND (price > 5 * median_price OR price < median_price / 5)
