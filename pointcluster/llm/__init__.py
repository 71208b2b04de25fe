"""Operators for preparing language-model training text: deduplication, filtering, mixing and token files."""
