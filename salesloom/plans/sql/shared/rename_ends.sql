-- Where each retired id ends up, found by walking back from the ids that have no successor.
WITH RECURSIVE links AS (
    SELECT old_product_id, new_product_id FROM tidy_product_renames
    WHERE old_product_id IS NOT NULL AND new_product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY old_product_id ORDER BY renamed_on DESC NULLS LAST, new_product_id) = 1
), walk AS (
    SELECT old_product_id, new_product_id AS current_product_id, 1 AS hops
    FROM links WHERE new_product_id NOT IN (SELECT old_product_id FROM links)
    UNION ALL
    SELECT l.old_product_id, w.current_product_id, w.hops + 1
    FROM links l JOIN walk w ON l.new_product_id = w.old_product_id
)
SELECT old_product_id, current_product_id, hops FROM links LEFT JOIN walk USING (old_product_id)
