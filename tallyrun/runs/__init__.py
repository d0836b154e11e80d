"""Storage and analysis of the report job's run log."""
