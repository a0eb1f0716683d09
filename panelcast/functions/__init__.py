"""Column expressions: calendar helpers, number and date formatting, display names."""
