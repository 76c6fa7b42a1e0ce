"""Readers and writers for raw files, staged tables, stored tables and shared scratch storage."""
