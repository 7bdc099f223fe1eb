"""DataFrame operators not built into Spark, designed to handle skewed keys."""
