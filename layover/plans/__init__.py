"""Predefined queries over a directory of the standard Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate files are written to
scratch space. The ``<QUERY>_SQL`` constant next to a query holds the equivalent DuckDB SQL, over
views named after the tables; the tests compare the two results.
"""
