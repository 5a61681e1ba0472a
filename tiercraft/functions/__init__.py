"""Column-level cleaning and naming functions (pure Spark expressions)."""
