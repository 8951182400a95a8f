"""Models that are trained with Spark ML and stored as small tables.

Inference uses native column expressions, so it benefits from Spark's code generation and also
works on streaming DataFrames.
"""
