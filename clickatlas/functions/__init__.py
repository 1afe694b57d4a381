"""Column expressions: native Spark functions applied to click and dimension columns."""
