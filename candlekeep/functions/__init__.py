"""Column expressions used inside the operators (all built-in Spark functions)."""
