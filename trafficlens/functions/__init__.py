"""Column expressions: typing of log text, labels, grades, URL paths and wall-clock arithmetic."""
