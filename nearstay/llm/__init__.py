"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators select only the
columns they need, so extra columns never cause name collisions. Null text is treated as an empty string,
and empty input produces empty output. Nothing else in the library depends on this package.
"""
