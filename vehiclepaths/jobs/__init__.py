"""Batch jobs that write output. Each takes DataFrames and output locations, and is idempotent."""
