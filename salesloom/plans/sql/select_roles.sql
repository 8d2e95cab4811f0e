-- The merged columns that the reports read.
SELECT category, seller_name, price, quantity, sale_date FROM merged_sales
