-- Workbooks keep every cell of the catalog, except that empty text comes back null.
SELECT nullif(COLUMNS(*), '') AS '\0' FROM products
