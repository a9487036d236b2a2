"""Column expressions and documented code lists."""
