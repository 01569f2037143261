"""Column expressions for the marketplace's business rules, using only built-in Spark functions."""
