"""Operators for preparing language-model training data: deduplication, filtering, scoring, packing and output."""
