"""Column expressions used across the jobs; every one is a native Spark expression."""
