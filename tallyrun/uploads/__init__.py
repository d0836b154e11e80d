"""Validation, ingestion and publishing of uploaded transaction CSV files."""
