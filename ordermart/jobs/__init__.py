"""Runnable jobs: each reads the raw shop tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, source_dir, ...)``; keyword
arguments carry its parameters. Where a job's result can be stated in SQL,
the module keeps that statement next to it as ``<NAME>_SQL`` (plain SQL over
the raw tables by their names), which the tests run on DuckDB as an
independent check.
"""
