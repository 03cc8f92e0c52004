"""Column expressions for timestamps, JSON, text and validation."""
