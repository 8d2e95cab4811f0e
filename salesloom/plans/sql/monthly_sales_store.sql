-- The merged sales by period. The two latest dated periods come from the second load.
SELECT period,
       CASE WHEN period != 'undated' AND rank() OVER (ORDER BY period = 'undated', period DESC) <= 2
            THEN 2 ELSE 1 END AS load_no,
       count(*) AS row_count, count(price) AS priced_rows, @sum(price) AS price_sum
FROM (SELECT @period(day) AS period, price FROM merged_sales) GROUP BY period
