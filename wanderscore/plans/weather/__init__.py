"""Weather snapshots: next month's climate in each region, compared with Seoul today."""
