"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A query that wraps a job runs it against a temporary store and returns the job's output. The data
directory is never written to. `sql/` holds reference SQL for most queries, used by the tests.
"""
