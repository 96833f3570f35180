"""Batch jobs, organised into one package per domain.

In each package, the job modules operate on DataFrames and paths, ``queries`` binds them to the
standard tables in a data directory, and ``sql`` holds the DuckDB reference queries used in tests.
"""
