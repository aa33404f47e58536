"""Predefined queries over a directory containing the retail chain's tables under their standard names.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to scratch
storage and return the stored result. A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL. It
serves as documentation and as a test reference, and is never executed by the library.
"""
