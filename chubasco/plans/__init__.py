"""Lazy DataFrame transformations that define the data model's tables. This package does not write to the lake."""
