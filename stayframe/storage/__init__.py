"""Stored tables, table layouts and file exports."""
