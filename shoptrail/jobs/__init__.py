"""Batch jobs that read the shop's tables, run operators and store the results. All jobs are idempotent."""
