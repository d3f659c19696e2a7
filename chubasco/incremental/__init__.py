"""Incremental jobs that update existing tables in place instead of rebuilding them."""
