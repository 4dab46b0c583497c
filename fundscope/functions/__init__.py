"""Column expressions: missing-value tokens, guarded casts, CSV records and fields."""
