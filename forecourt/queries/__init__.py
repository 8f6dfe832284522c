"""Predefined queries over a snapshot, a directory that stores each table as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is read-only; jobs
write their output to a new directory under the session's shared scratch space. The ``*_sql`` modules
provide equivalent DuckDB SQL to verify the results independently.
"""
