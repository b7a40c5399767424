"""Operators that turn a document corpus into training data: filters, near-duplicates, tokens, search."""
