-- The monthly report of the whole live feed.
SELECT category, CAST(month(sold_at) AS INTEGER) AS month, @stats(price)
FROM feed_sales f JOIN clean_products p ON f.product_id IS NOT DISTINCT FROM p.product_id
WHERE category IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
