-- The shop's export under its declared types, with the cells that do not fit.
SELECT order_id, product_id, category, seller_name,
       @integer(s.quantity) AS quantity, @number(s.price) AS price, @number(s.amount_paid) AS amount_paid,
       @month_first_day(s.sale_date) AS sale_date, @boolean(s.gift) AS gift, postal_code, note,
       list_filter([
           CASE WHEN s.quantity IS NOT NULL AND @integer(s.quantity) IS NULL THEN 'quantity' END,
           CASE WHEN s.price IS NOT NULL AND @number(s.price) IS NULL THEN 'price' END,
           CASE WHEN s.amount_paid IS NOT NULL AND @number(s.amount_paid) IS NULL THEN 'amount_paid' END,
           CASE WHEN s.sale_date IS NOT NULL AND @month_first_day(s.sale_date) IS NULL THEN 'sale_date' END,
           CASE WHEN s.gift IS NOT NULL AND @boolean(s.gift) IS NULL THEN 'gift' END
       ], lambda name: name IS NOT NULL) AS bad_columns
FROM clean_shop_exports s
