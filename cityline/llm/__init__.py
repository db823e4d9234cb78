"""Operators for preparing language-model training text: cleaning, de-duplicating, indexing and packing."""
