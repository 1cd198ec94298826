"""Data quality checks across all input tables."""
