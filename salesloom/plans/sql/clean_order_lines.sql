-- The order lines without marks, padding, blank rows and repeats.
SELECT * FROM clean_order_lines
