"""Readers and writers for input tables, raw text, scratch tables and versioned tables."""
