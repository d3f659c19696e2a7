"""Spark jobs that analyze a retail chain's sales against rainfall measured near its stores."""

__version__ = "0.1.0"
