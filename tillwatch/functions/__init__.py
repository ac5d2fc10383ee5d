"""Column expressions for timestamps, amounts and text, using only built-in Spark functions."""
