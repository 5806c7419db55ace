"""Column expressions for text cleaning, strict JSON parsing, feed responses and geospatial operations."""
