"""Hourly bicycle rentals: calendar and weather features, and a demand forecast."""
