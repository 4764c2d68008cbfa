"""Machine learning jobs for case records: predictions, recommendations and anomaly scores."""
