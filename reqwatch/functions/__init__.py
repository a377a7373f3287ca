"""Column expressions: time arithmetic, JSON, detection rules and statistics."""
