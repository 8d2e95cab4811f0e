"""Run the report job over thousands of small upload sets at once.

Each uploaded file has its own schema, so rows are stored as string arrays, with the column names in
a separate file metadata table. Cleaning, merging and reporting are then ordinary aggregations and
joins over the rows of all files, with the file or set ID as part of the key.
"""
