"""Queries over listings, reviews and timings, grouped by subject."""
