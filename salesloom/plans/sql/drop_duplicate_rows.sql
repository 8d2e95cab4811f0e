-- The live feed without exact copies.
SELECT DISTINCT * FROM sale_feed
