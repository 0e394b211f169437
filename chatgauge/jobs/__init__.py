"""Batch jobs that write their results to a given output path and fail if it already exists."""
