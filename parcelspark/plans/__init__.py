"""Jobs: each reads the sale tables from a folder and composes operators.

Every job is a function ``(spark, folder) -> DataFrame``.  Where a job's result
can be stated in plain SQL, the SQL sits beside it as a constant named for what
it computes; tests run that SQL in DuckDB over the same Parquet tables and
compare.
"""
