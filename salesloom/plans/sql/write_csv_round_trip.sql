-- CSV keeps every cell of the shop's export, except that empty text comes back null.
SELECT nullif(COLUMNS(*), '') AS '\0' FROM shop_exports
