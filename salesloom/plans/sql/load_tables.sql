-- The tidied lookups joined, whatever format each was read from.
SELECT * FROM tidy_products LEFT JOIN tidy_sellers USING (seller_id) LEFT JOIN tidy_sales_regions USING (region_name)
