"""Column expressions for text fields, dates and vectors, using only Spark built-in functions."""
