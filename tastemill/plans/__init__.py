"""Predefined queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data also take ``output``, a directory for their tables and checkpoint. When rerun
with the same ``output``, batch queries overwrite their tables, while streaming and publishing queries resume.
Without ``output``, each run uses a new directory under ``spark.checkpoint.dir``.

Each ``_sql`` module defines the expected results of its sibling module in DuckDB SQL, for use in tests.
"""
