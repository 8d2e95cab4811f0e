-- The tidied order lines with price times quantity.
SELECT *, price * quantity AS "Total" FROM tidy_order_lines
