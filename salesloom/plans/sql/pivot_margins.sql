-- Unit prices by manager and category, with all totals.
SELECT coalesce(m.manager, 'All') AS manager, coalesce(m.category, 'All') AS category,
       @sum(price) AS "sum", count(price) AS "count"
FROM merged_sales m WHERE m.manager IS NOT NULL AND m.category IS NOT NULL
GROUP BY CUBE (m.manager, m.category) HAVING count(*) > 0
