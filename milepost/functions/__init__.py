"""Column expressions using only Spark built-ins. Invalid input returns null instead of raising."""
