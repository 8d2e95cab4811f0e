"""Spark SQL expression builders for cell-level transformations.

Most functions here take and return SQL strings, so the same definition works on a column, on an array
element inside a lambda and in a filter, and the whole expression is sent to the JVM in a single call.
"""
