-- All three joins of the chain.
SELECT l.*, r.manager
FROM lines_with_sellers l LEFT JOIN clean_sales_regions r ON l.region_name IS NOT DISTINCT FROM r.region_name
