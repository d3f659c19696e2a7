"""Column expressions: text parsing, distances, calendar parts and statistics."""
