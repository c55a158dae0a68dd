"""Readers for tables, folders of files, archives and catalogue pages."""
