"""Ingestion, data quality checks and regional aggregation of monthly weather station records."""
