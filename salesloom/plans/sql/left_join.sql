-- The cleaned order lines with their rows of the catalog.
SELECT * EXCLUDE (day) FROM lines_with_products
