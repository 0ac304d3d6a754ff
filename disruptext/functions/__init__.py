"""Column expressions for text cleaning and measuring."""
