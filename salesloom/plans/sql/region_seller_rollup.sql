-- Lines, orders, units and revenue at every level from seller to grand total.
SELECT CAST(3 - bit_count(grouping(m.manager, m.region_name, m.seller_name)) AS INTEGER) AS depth,
       coalesce(m.manager, 'All') AS manager, coalesce(m.region_name, 'All') AS region_name,
       coalesce(m.seller_name, 'All') AS seller_name,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, @cents(price * quantity) AS revenue
FROM merged_sales m WHERE m.manager IS NOT NULL AND m.region_name IS NOT NULL AND m.seller_name IS NOT NULL
GROUP BY ROLLUP (m.manager, m.region_name, m.seller_name) HAVING count(*) > 0
