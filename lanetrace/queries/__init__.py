"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)``. Queries that write tables use a new directory
under the session's shared directory. The ``*_sql`` modules contain equivalent DuckDB SQL, which
the tests use as a reference.
"""
