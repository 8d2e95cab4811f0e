-- Each sale of the live feed once.
SELECT * EXCLUDE (arrived_at) FROM feed_sales
