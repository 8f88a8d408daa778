"""Warehouse batch jobs, with one package per subject area.

In each package, `queries.py` runs the jobs on a directory of input tables, and `sql/` contains
the equivalent DuckDB reference queries that the tests compare results against.
"""
