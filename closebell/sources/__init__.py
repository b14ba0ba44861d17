"""Readers and writers for landed feeds, staged CSV, catalog tables and tables that support upserts."""
