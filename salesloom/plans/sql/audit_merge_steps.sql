-- How the keys on the two sides of each join meet.
WITH steps (step_no, lookup_name) AS (
    VALUES (1, 'products'), (2, 'sellers'), (3, 'sales_regions')
), left_keys (step_no, key) AS (
    SELECT 1, product_id FROM dated_lines
    UNION ALL SELECT 2, seller_id FROM lines_with_products
    UNION ALL SELECT 3, region_name FROM lines_with_sellers
), right_keys (step_no, key) AS (
    SELECT 1, product_id FROM clean_products
    UNION ALL SELECT 2, seller_id FROM clean_sellers
    UNION ALL SELECT 3, region_name FROM clean_sales_regions
), matched AS (
    SELECT *, (
        SELECT count(*) FROM right_keys r WHERE r.step_no = l.step_no AND r.key IS NOT DISTINCT FROM l.key
    ) AS matches FROM left_keys l
), unused AS (
    SELECT r.step_no
    FROM right_keys r ANTI JOIN left_keys l ON r.step_no = l.step_no AND r.key IS NOT DISTINCT FROM l.key
)
SELECT step_no, lookup_name, count(matches) AS rows_in, count(matches) FILTER (key IS NULL) AS null_key_rows,
       count(*) FILTER (matches = 0) AS unmatched_rows, count(*) FILTER (matches > 1) AS multiplied_rows,
       CAST(coalesce(sum(matches), 0) AS BIGINT) + count(*) FILTER (matches = 0) AS rows_out,
       (SELECT count(*) FROM unused u WHERE u.step_no = steps.step_no) AS unused_lookup_rows
FROM steps LEFT JOIN matched USING (step_no) GROUP BY step_no, lookup_name
