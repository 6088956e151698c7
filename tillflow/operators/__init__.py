"""Transformations from DataFrames to DataFrames; they compose with ``DataFrame.transform``.

Operators never create or configure a session. Most only build a plan; those that must look at the
data first, to fit a model or to find hot keys, say so. Money comes out as exact decimals.
"""
