-- The three reports on unit prices, from Parquet sources.
SELECT * FROM unit_price_reports
