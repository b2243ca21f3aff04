"""Operators for preparing language-model training text: dedup, filters, scoring, packing."""
