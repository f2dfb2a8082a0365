"""Predefined queries that each run a job on the tables in a data directory and return its result.

All queries take `(spark, data_dir)` and write any output to a new directory under
`spark.checkpoint.dir`. The `*_SQL` constant next to a query holds the equivalent DuckDB SQL, and
the tests compare their results.
"""
