-- Summed unit prices by region and calendar month, with totals.
SELECT coalesce(region, 'All') AS region_name, region IS NULL AS is_total,
       @sum(CASE m WHEN 1 THEN price END) AS m01, @sum(CASE m WHEN 2 THEN price END) AS m02,
       @sum(CASE m WHEN 3 THEN price END) AS m03, @sum(CASE m WHEN 4 THEN price END) AS m04,
       @sum(CASE m WHEN 5 THEN price END) AS m05, @sum(CASE m WHEN 6 THEN price END) AS m06,
       @sum(CASE m WHEN 7 THEN price END) AS m07, @sum(CASE m WHEN 8 THEN price END) AS m08,
       @sum(CASE m WHEN 9 THEN price END) AS m09, @sum(CASE m WHEN 10 THEN price END) AS m10,
       @sum(CASE m WHEN 11 THEN price END) AS m11, @sum(CASE m WHEN 12 THEN price END) AS m12,
       round(sum(price), 6) AS all_months
FROM (SELECT region_name AS region, month(day) AS m, price FROM lines_with_sellers)
WHERE region IS NOT NULL AND m IS NOT NULL GROUP BY ROLLUP (region)
