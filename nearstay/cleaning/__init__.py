"""Validation and normalization rules for incoming records."""
