-- The cleaned sales left-joined to products, sellers and regions.
SELECT * EXCLUDE (day) FROM merged_sales
