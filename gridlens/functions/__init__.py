"""Column expressions: times, numbers, text, units, bands and statistics."""
