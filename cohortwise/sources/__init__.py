"""Schemas, readers, writers and stored tables."""
