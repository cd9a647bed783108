"""Reusable relational operators: filters, lookups, ranking and approximate counts."""
