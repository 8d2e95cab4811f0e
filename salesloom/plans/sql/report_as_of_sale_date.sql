-- Unit prices under the category that was in force when the sale's day began.
WITH updates AS (
    SELECT * FROM tidy_product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
), in_force AS (
    SELECT l.*, u.update_id, CASE WHEN u.change_type IS DISTINCT FROM 'delete' THEN u.category END AS category
    FROM (SELECT * FROM dated_lines WHERE product_id IS NOT NULL AND day IS NOT NULL) l
    ASOF LEFT JOIN updates u ON l.product_id = u.product_id AND CAST(l.day AS TIMESTAMP) >= u.changed_at
), placed AS (
    SELECT category, day, price FROM in_force
    UNION ALL
    SELECT p.category, day, price FROM in_force JOIN clean_products p USING (product_id) WHERE update_id IS NULL
)
SELECT category, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, @stats(price)
FROM placed WHERE category IS NOT NULL GROUP BY ALL
