-- Monthly revenue by category, gaps filled, beside earlier months.
WITH sold AS (
    SELECT category, year(day) * 12 + month(day) - 1 AS n, @cents(price * quantity) AS revenue
    FROM lines_with_products WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), months AS (
    SELECT category, CAST(n // 12 AS INTEGER) AS year, CAST(n % 12 + 1 AS INTEGER) AS month,
           coalesce(revenue, 0) AS revenue
    FROM (SELECT category, unnest(generate_series(min(n), max(n))) AS n FROM sold GROUP BY category)
    LEFT JOIN sold USING (category, n)
)
SELECT *, lag(revenue) OVER in_time AS previous_month, lag(revenue, 12) OVER in_time AS year_ago,
       round(sum(revenue) OVER (PARTITION BY category, year ORDER BY month), 2) AS year_to_date
FROM months WINDOW in_time AS (PARTITION BY category ORDER BY year, month)
