"""Idempotent batch jobs that chain operators and write the results to the store's tables."""
