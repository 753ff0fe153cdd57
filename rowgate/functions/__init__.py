"""Column expressions: text cleaning, number parsing and JSON encoding."""
