"""Retail jobs, with one package per subject area.

In each package, ``queries`` holds the entry points, which take a SparkSession and the input directory. The other
modules transform DataFrames. The ``.sql`` files are equivalent DuckDB queries that the tests compare against.
"""
