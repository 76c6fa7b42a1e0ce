"""Scalar expressions that use only Spark SQL built-in functions.

Each function takes SQL expression strings, usually column names, and returns an expression string
for `selectExpr`, `where` or `functions.expr`. A projection of 62 such fields therefore needs one
JVM call per field instead of one per operator.
"""
