"""Column expressions for date/time arithmetic, JSON parsing, statistics, text matching and classification."""
