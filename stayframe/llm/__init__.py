"""Operators that turn a raw text corpus into training data: filter, deduplicate, score, mix and tokenize."""
