"""Column expressions and token filters."""
