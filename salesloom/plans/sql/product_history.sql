-- Dated versions of each product. A deleted product's state is null.
WITH states AS (
    SELECT product_id, changed_at,
           CASE WHEN change_type IS DISTINCT FROM 'delete' THEN [product_name, category, seller_id] END AS state
    FROM tidy_product_updates WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY changed_at)
)
SELECT product_id, CAST(count(state) OVER in_time AS INTEGER) AS version_no,
       state[1] AS product_name, state[2] AS category, state[3] AS seller_id,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY changed_at) QUALIFY state IS NOT NULL
