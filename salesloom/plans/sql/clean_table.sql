-- The cleaned catalog.
SELECT * FROM clean_products
