"""Column expressions for dates, numbers, outcome labels and JSON strings."""
