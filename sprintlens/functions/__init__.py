"""Column expressions built from Spark's native functions, plus the stemmer."""
