"""Column expressions and window specifications that use only Spark's built-in functions."""
