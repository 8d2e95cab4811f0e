-- Each seller's rank and share in their region and year, and their rank the year before.
WITH ranked AS (
    SELECT *, rank() OVER (peers ORDER BY revenue DESC) AS rank_no, round(sum(revenue) OVER peers, 2) AS whole
    FROM (
        SELECT region_name, CAST(year(day) AS INTEGER) AS year, seller_id, @cents(price * quantity) AS revenue
        FROM lines_with_sellers WHERE region_name IS NOT NULL AND seller_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY region_name, year)
)
SELECT r.* EXCLUDE (whole), CASE WHEN r.whole > 0 THEN r.revenue / r.whole END AS share, b.rank_no AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.region_name = r.region_name AND b.seller_id = r.seller_id AND b.year = r.year - 1
