"""Column expressions for feed values, names, timestamps and keys."""
