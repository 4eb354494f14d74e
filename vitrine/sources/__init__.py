"""Readers and parsers for all input sources."""
