-- The three reports with the manager as the seller.
WITH sales AS (
    SELECT manager AS seller, category, CAST(month(day) AS VARCHAR) AS month, price AS amount FROM merged_sales
), credited AS (
    SELECT * FROM sales WHERE seller IS NOT NULL AND category IS NOT NULL
), detailed AS (
    SELECT seller, category, @stats(amount) FROM credited GROUP BY ALL
)
SELECT 'monthly' AS report, category AS key1, month AS key2, @stats(amount)
FROM sales WHERE category IS NOT NULL AND month IS NOT NULL GROUP BY category, month
UNION ALL
SELECT 'detailed', * FROM detailed
UNION ALL
SELECT 'sellers', seller, category, coalesce("sum", 0), NULL, NULL
FROM (SELECT DISTINCT seller, unnest((SELECT list(DISTINCT category) FROM detailed)) AS category FROM detailed)
LEFT JOIN detailed USING (seller, category)
UNION ALL
SELECT 'sellers', seller, 'All', round(sum(amount), 6), NULL, NULL FROM credited GROUP BY seller
UNION ALL
SELECT 'sellers', 'All', coalesce(category, 'All'), @sum(amount), NULL, NULL FROM credited GROUP BY ROLLUP (category)
