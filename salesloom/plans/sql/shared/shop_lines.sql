-- The shop's export, cleaned as text and then typed.
SELECT order_id, product_id, category, seller_name,
       @integer(quantity) AS quantity, @number(price) AS price, @month_first_day(sale_date) AS day
FROM clean_shop_exports
