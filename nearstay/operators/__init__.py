"""Reusable DataFrame transformations, including spatial operators, with no rental-specific logic."""
