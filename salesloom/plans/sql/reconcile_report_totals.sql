-- Rows and summed prices by month at each stage of the job.
WITH raw AS (
    SELECT @period(day) AS period, count(*) AS raw_rows, @cents(price) AS raw_sum
    FROM (SELECT price, @iso_day(sale_date) AS day FROM tidy_order_lines) GROUP BY ALL
), cleaned AS (
    SELECT @period(day) AS period, count(*) AS clean_rows, @cents(price) AS clean_sum FROM dated_lines GROUP BY ALL
), merged AS (
    SELECT @period(day) AS period, count(*) AS merged_rows, @cents(price) AS merged_sum,
           @cents(CASE WHEN category IS NOT NULL AND day IS NOT NULL THEN price END) AS monthly_sum,
           @cents(CASE WHEN category IS NOT NULL AND seller_name IS NOT NULL THEN price END) AS sellers_sum
    FROM merged_sales GROUP BY ALL
)
SELECT period, coalesce(COLUMNS('.*_rows'), 0) AS '\0', coalesce(COLUMNS('.*_sum'), 0) AS '\0'
FROM raw LEFT JOIN cleaned USING (period) LEFT JOIN merged USING (period)
