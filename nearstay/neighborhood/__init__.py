"""Neighborhood features for homes. The sources share no join key, so they are joined by distance."""
