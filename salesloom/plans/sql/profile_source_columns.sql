-- Nulls, distinct values and the commonest value of every cleaned column.
WITH cells AS (
    SELECT 'order_lines' AS table_name, *
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (price + 0 AS price) FROM clean_order_lines))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM clean_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sellers', * FROM clean_sellers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_regions', * FROM clean_sales_regions
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS uses, count(cell) AS filled,
           CASE WHEN column_name NOT IN ('quantity', 'price') THEN cell END AS text
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0, 0, NULL FROM information_schema.columns
    WHERE table_name IN ('order_lines', 'products', 'sellers', 'sales_regions')
)
SELECT table_name, column_name, CAST(sum(uses) AS BIGINT) AS row_count,
       CAST(sum(uses - filled) AS BIGINT) AS null_count, count(cell) AS distinct_count, max(filled) AS top_count,
       first(text ORDER BY filled DESC, text) AS top_value, CAST(max(length(text)) AS INTEGER) AS max_length,
       max(filled) <= 1 AS is_unique
FROM counted GROUP BY ALL
