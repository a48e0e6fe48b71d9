"""Column expressions and caller-function wrappers."""
