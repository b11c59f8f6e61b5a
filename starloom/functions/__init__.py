"""Column expressions for cleansing text, dates and monetary values using Spark's built-in functions."""
