"""Whole jobs over the input tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``) and returns a
lazy plan; nothing is collected. Where a job's result can be stated in plain
SQL, the SQL sits beside it as a constant named for what it computes; the
tests run it in DuckDB over the same tables and compare.
"""
