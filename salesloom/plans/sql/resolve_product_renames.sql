-- The id in use today for every retired id.
SELECT *, current_product_id IS NULL AS in_loop FROM rename_ends
