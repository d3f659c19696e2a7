"""Data-quality checks for rejected records, anomalies that pass cleaning, and rows excluded from the model."""
