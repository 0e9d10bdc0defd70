"""Read-only reports for feed owners, operators and consumers. Each takes DataFrames and returns a DataFrame."""
