"""Vectorized NumPy and Arrow helpers that the operators run inside their Spark tasks."""
