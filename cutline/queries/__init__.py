"""Predefined queries that run the library on a directory of the shop's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
directory under ``spark.checkpoint.dir``; call the jobs in ``plans`` and ``streaming`` to choose
the output path. The ``*_sql`` modules contain equivalent reference queries in DuckDB SQL.
"""
