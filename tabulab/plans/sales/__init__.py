"""Daily shop sales: ingestion, monthly panel data and a next-month forecast."""
