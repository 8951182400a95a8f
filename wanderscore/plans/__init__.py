"""Batch jobs and reports, grouped by domain.

In each domain, the core modules contain DataFrame transformations. ``queries`` runs them against
a location, ``steps`` runs individual stages of the domain's main job, and ``sql`` provides
equivalent DuckDB reference queries for the tests.
"""
