"""Stored tables and marts that are updated incrementally as orders change."""
