"""Predefined queries that run on a directory of input tables with the default settings.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files also take an
optional `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. A `.sql` file next to
a query is an independent reference implementation in DuckDB SQL; the tests compare their results.
"""
