"""Machine learning jobs: forecasting, classification, clustering and anomaly detection."""
