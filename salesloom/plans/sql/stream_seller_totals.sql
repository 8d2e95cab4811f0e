-- The detailed sellers report of past and live sales together.
SELECT seller_name, category, @stats(price), count(price) FILTER (live) AS feed_count
FROM (
    SELECT seller_name, category, price, false AS live FROM lines_with_sellers
    UNION ALL
    SELECT seller_name, category, price, true FROM feed_with_sellers
)
WHERE seller_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
