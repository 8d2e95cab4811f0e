-- The pivot of unit prices, seller by category, cell by cell.
WITH cells AS (
    SELECT seller_name, category, round(sum(price), 6) + 0 AS amount
    FROM merged_sales WHERE seller_name IS NOT NULL AND category IS NOT NULL
    GROUP BY CUBE (seller_name, category)
), pivot_rows AS (
    SELECT seller_name, row_number() OVER (ORDER BY seller_name NULLS LAST) AS row_no FROM cells WHERE category IS NULL
), pivot_columns AS (
    SELECT category, row_number() OVER (ORDER BY category NULLS LAST) AS col_no FROM cells WHERE seller_name IS NULL
), grid AS (
    SELECT *, unnest((SELECT list(pivot_columns) FROM pivot_columns), recursive := true) FROM pivot_rows
)
SELECT coalesce(g.seller_name, 'All') AS seller_name, coalesce(g.category, 'All') AS category,
       CASE WHEN g.seller_name IS NOT NULL AND g.category IS NULL THEN amount ELSE coalesce(amount, 0) END AS "sum",
       row_no, CAST(col_no AS INTEGER) AS col_no
FROM grid g
LEFT JOIN cells c ON g.seller_name IS NOT DISTINCT FROM c.seller_name AND g.category IS NOT DISTINCT FROM c.category
