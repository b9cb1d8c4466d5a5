"""Operators: topic parsing, fact loading, dimension loads, quality checks."""
