-- Each region's day, with the sales that arrived at or after 06:00 the next day apart.
SELECT region_name, sale_date,
       count(*) FILTER (NOT late) AS on_time_lines,
       @cents(CASE WHEN NOT late THEN price * quantity END) AS on_time_revenue,
       count(*) FILTER (late) AS late_lines,
       @cents(CASE WHEN late THEN price * quantity END) AS late_revenue
FROM (
    SELECT *, CAST(sold_at AS DATE) AS sale_date, arrived_at >= CAST(sold_at AS DATE) + INTERVAL 30 HOURS AS late
    FROM feed_with_sellers
)
WHERE region_name IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
