"""Generic distributed DataFrame operators with no catalogue-specific logic."""
