"""Exchange rates: bank feed ingestion, currency scoring and historical analysis."""
