"""Column expressions for parsing, dates, text and error metrics."""
