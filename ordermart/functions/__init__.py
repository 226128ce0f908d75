"""Scalar expressions that use only Spark built-in functions.

These helpers take column names and return a ``Column``. Most use a single SQL expression, because
building a 56-column projection from individual Column API calls adds seconds of planning time.
"""
