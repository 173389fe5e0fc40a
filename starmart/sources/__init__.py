"""Data sources: raw JSON directories, raw text tables, and typed tables."""
