-- Products classed by the share of revenue ranked ahead of them.
SELECT product_id, revenue, rank_no, through / whole AS cumulative_share,
       CASE WHEN (through - own) * 100 < whole * 80 THEN 'A'
            WHEN (through - own) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS rank_no, sum(own) OVER best_first AS through, sum(own) OVER () AS whole
    FROM (
        SELECT product_id, @cents(price * quantity) AS revenue, CAST(revenue * 100 AS BIGINT) AS own
        FROM clean_order_lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
