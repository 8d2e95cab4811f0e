-- Keys in at least one percent of the merged rows.
SELECT * FROM (
    SELECT key_column, key_value, count(*) AS row_estimate, (SELECT count(*) FROM lines_with_sellers) AS total_rows
    FROM lines_with_sellers UNPIVOT (key_value FOR key_column IN (product_id, seller_id, region_name))
    GROUP BY key_column, key_value
) WHERE row_estimate * 100 >= total_rows
