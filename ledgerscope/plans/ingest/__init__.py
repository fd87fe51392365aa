"""Validate, enrich and load incoming records."""
