"""Column expressions and supporting scalar helpers."""
