"""Column expressions for validation, time, distance and fraud detection rules."""
