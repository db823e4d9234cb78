"""Reusable DataFrame operators: folded grouping, rankings, null-safe keys, surrogate IDs."""
