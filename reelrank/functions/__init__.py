"""Column expressions, plus a few array helpers that run inside tasks."""
