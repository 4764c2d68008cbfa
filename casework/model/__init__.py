"""Data model for case records: tables, relations, keys and rules. Runs no Spark jobs."""
