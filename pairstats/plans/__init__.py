"""Predefined queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
files take an ``output`` directory, which defaults to a new one in the shared folder. Each module
has a companion ``*_sql`` module with equivalent DuckDB SQL, used to verify results independently.
"""
