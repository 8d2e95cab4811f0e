-- The cells that cleaning changes and the rows that it drops, by table.
WITH raw AS (
    SELECT 'order_lines' AS table_name,
           [order_id, product_id, sale_date, CASE WHEN isnan(price) THEN 'NaN' END] AS cells FROM order_lines
    UNION ALL SELECT 'products', [*COLUMNS(*)] FROM products
    UNION ALL SELECT 'sellers', [*COLUMNS(*)] FROM sellers
    UNION ALL SELECT 'sales_regions', [*COLUMNS(*)] FROM sales_regions
    UNION ALL SELECT 'shop_exports', [*COLUMNS(*)] FROM shop_exports
), counted AS (
    SELECT table_name, count(*) AS rows_read,
           CAST(sum(len(list_filter(cells, lambda c: @is_mark(c)))) AS BIGINT) AS marked_cells,
           CAST(sum(len(list_filter(cells, lambda c: c != @strip(c)))) AS BIGINT) AS padded_cells
    FROM raw GROUP BY ALL
), kept (table_name, filled, rows_kept) AS (
    SELECT 'order_lines', count(*), count(DISTINCT t) FROM normal_order_lines t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM normal_products t
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT t) FROM normal_sellers t
    UNION ALL SELECT 'sales_regions', count(*), count(DISTINCT t) FROM normal_sales_regions t
    UNION ALL SELECT 'shop_exports', count(*), count(DISTINCT t) FROM normal_shop_exports t
)
SELECT table_name, coalesce(rows_read, 0) AS rows_read,
       coalesce(marked_cells, 0) AS marked_cells, coalesce(padded_cells, 0) AS padded_cells,
       coalesce(rows_read, 0) - filled AS blank_rows, filled - rows_kept AS repeated_rows, rows_kept
FROM kept LEFT JOIN counted USING (table_name)
