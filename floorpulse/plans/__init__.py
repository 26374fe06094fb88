"""Named queries that run operators and jobs against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under ``spark.checkpoint.dir``. A ``<QUERY>_SQL`` constant holds a simple reference
implementation in DuckDB SQL, which the tests compare with the Spark result.
"""
