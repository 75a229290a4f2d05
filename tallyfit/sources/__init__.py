"""Readers and writers for tables, raw text, CSV, and incrementally updated tables."""
