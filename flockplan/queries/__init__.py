"""Predefined queries over a directory of input tables. Each is a function of ``(spark, data_dir)``.

Queries use the default rules, serialise arrays as strings, and write any output to a new directory under
``spark.checkpoint.dir``. Each module has a ``_sql`` counterpart containing the DuckDB reference queries
that the tests use to check exact results.
"""
