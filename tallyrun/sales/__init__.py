"""Cleaning, enrichment, aggregation and ranking of sales transactions."""
