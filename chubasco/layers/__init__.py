"""Batch jobs that build the Bronze, Silver and Gold layers, and the refresh job that orchestrates them."""
