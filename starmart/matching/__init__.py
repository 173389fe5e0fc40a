"""Exact and fuzzy matching of logged tracks to the catalogue."""
