"""Skew-tolerant DataFrame operators that Spark does not provide."""
