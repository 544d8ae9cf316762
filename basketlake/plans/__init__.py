"""Entry points that run each job and operator against a directory of input tables.

Each plan takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet`` for the input
tables, and returns a DataFrame. Plans that write output use an isolated workspace and return the
data read back from it. Where the logic can be expressed in SQL, a plan has an equivalent DuckDB
query over the same tables, which the tests use as a reference.
"""
