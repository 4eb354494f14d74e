"""Sinks for file exports and incrementally updated Parquet tables."""
