"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that publish tables write to a new directory
under `spark.checkpoint.dir`; call the job in `workgauge.plans` or `workgauge.streaming` to set the output location.

If a result can be expressed in SQL, a DuckDB `.sql` file with the same name is stored next to the query, and the
tests compare their results.
"""
