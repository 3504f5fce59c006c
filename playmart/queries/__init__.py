"""Entry points for running every job and report against a dataset directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to a scratch database,
so the directory is never modified. Where a result can be expressed in SQL, a DuckDB reference
query is defined alongside the function, and the tests compare their results.
"""
