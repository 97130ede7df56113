"""Readers for folders, catalog tables, relational databases and message streams."""
