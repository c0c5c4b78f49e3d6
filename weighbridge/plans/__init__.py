"""Runnable jobs. Each takes ``(spark, data_dir)``, composes operators over the input tables and returns a DataFrame.

Jobs that write data also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries, and the tests compare their results.
"""
