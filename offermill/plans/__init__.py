"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a job with side effects direct its output to a scratch directory that lasts for the
lifetime of the application. To persist the results, call the job in ``offermill.jobs`` or
``offermill.streaming`` with your own output directory. Each ``*_sql`` module provides equivalent
DuckDB SQL for its sibling module, used as a reference in tests.
"""
