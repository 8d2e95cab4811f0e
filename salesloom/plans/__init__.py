"""Built-in jobs over the marketplace tables.

Each job takes a SparkSession and the directory that holds the tables, and returns a DataFrame. Jobs
that also write output take an `out_dir`, which defaults to a new directory on shared storage.
"""
