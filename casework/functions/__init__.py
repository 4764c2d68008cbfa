"""Column expressions shared across jobs. All use built-in Spark functions rather than UDFs."""
