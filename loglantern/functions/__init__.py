"""Column expressions over log fields, using only Spark built-in functions."""
