"""Column expressions: each builds a native Spark expression, no Python UDFs."""
