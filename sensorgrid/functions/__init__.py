"""Column expressions for time arithmetic, data cleaning and statistics."""
