"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also accept an
``output_dir``, which defaults to a new subdirectory of the session's shared directory. A ``*_SQL`` constant
next to a query holds the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
