-- The three reports on unit prices. Reading the sources from CSV changes no figure.
SELECT * FROM unit_price_reports
