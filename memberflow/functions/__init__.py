"""Column expressions: every rule here compiles to a native Spark expression."""
