"""Read-only reports. Each takes a session and a source, and returns a DataFrame.

Sorted reports use their key as a tiebreaker, so frequent sort values do not skew partitions.
"""
