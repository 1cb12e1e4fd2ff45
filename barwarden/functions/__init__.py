"""Column expressions for dates, numbers and text, using only built-in Spark functions."""
