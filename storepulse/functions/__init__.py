"""Column expressions and helpers for their parameters."""
