"""Predefined queries over a data directory containing the input tables as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also accept
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Where a query can be
expressed in SQL, the matching `*_sql` module provides a DuckDB equivalent, and the tests compare the two.
"""
