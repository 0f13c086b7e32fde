"""Operators for preparing language-model training text: duplicates, quality, mixing, tokens."""
