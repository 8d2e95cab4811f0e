-- Daily revenue by seller with trailing totals over calendar days.
SELECT seller_id, day AS sale_date, round(amount, 2) AS revenue,
       round(sum(amount) OVER (in_time RANGE INTERVAL 6 DAYS PRECEDING), 2) + 0 AS revenue_7d,
       round(sum(amount) OVER (in_time RANGE INTERVAL 27 DAYS PRECEDING), 2) + 0 AS revenue_28d,
       CAST(count(*) OVER (in_time RANGE INTERVAL 27 DAYS PRECEDING) AS INTEGER) AS active_days_28d
FROM (
    SELECT seller_id, day, @sum(price * quantity) AS amount
    FROM lines_with_products WHERE seller_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY seller_id ORDER BY day)
