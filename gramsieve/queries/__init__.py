"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Each ``<topic>_sql`` module is a DuckDB reference implementation, written directly from the definitions, that the
tests compare against. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
