-- The type of each column of the shop's export, and its stripped cells by kind.
WITH cells AS (
    SELECT column_name, unnest([cell, @strip(cell)]) AS cell, unnest([false, true]) AS stripped
    FROM shop_exports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), kinds AS (
    SELECT column_name, stripped, CASE
        WHEN cell IS NULL OR @is_mark(cell) THEN 'missing'
        WHEN @integer(cell) IS NOT NULL THEN 'integer'
        WHEN @number(cell) IS NOT NULL THEN 'float'
        WHEN @boolean(cell) IS NOT NULL THEN 'boolean'
        ELSE 'text' END AS kind
    FROM cells
    UNION ALL
    SELECT column_name, unnest([false, true]), NULL FROM (DESCRIBE shop_exports)
), judged AS (
    SELECT column_name, stripped,
           CASE WHEN bool_and(kind = 'missing') IS NOT FALSE THEN 'empty'
                WHEN bool_and(kind IN ('missing', 'integer')) THEN 'integer'
                WHEN bool_and(kind IN ('missing', 'integer', 'float')) THEN 'float'
                WHEN bool_and(kind IN ('missing', 'boolean')) THEN 'boolean'
                ELSE 'text' END AS clean_type,
           count(*) FILTER (kind = 'missing') AS missing_cells,
           count(*) FILTER (kind = 'integer') AS integer_cells,
           count(*) FILTER (kind = 'float') AS float_cells,
           count(*) FILTER (kind = 'boolean') AS boolean_cells,
           count(*) FILTER (kind = 'text') AS text_cells
    FROM kinds GROUP BY ALL
)
SELECT column_name, raw.clean_type AS raw_type, bare.* EXCLUDE (column_name, stripped)
FROM judged raw JOIN judged bare USING (column_name) WHERE bare.stripped AND NOT raw.stripped
