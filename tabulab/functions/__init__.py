"""Column expressions for numbers, dates, text, probability distributions and UDFs."""
