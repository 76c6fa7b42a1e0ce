"""Structured Streaming jobs that incrementally update stored results as files arrive.

Late data is never dropped, and results don't depend on micro-batch boundaries.
"""
