"""Readers and writers for CSV, Excel workbooks, Parquet and mutable tables."""
