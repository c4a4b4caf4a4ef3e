"""Spark jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write data also accept ``output_dir``, which defaults to a temporary directory that lasts
for the lifetime of the application. Each module has a ``<module>_sql`` counterpart with a reference
implementation in plain DuckDB SQL, which the tests use to validate the job results.
"""
