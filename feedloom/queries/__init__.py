"""Predefined queries. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder is either a warehouse or a directory with one ``<name>.parquet`` per table, and is never modified. Queries
that write use a new warehouse in the cluster's shared folder, so they act as dry runs of the jobs they call.
The ``*_sql`` modules contain equivalent DuckDB SQL, used as reference implementations in the tests.
"""
