"""Batch jobs. Each takes input DataFrames, plus output locations if it writes data."""
