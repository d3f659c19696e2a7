"""Sensor network analysis: distances, imputation of missing readings, zones and new sensor placement."""
