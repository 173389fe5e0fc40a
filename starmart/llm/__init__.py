"""Corpus preparation for language-model training: filtering, deduplication, sanitisation, mixing and packing.

Nothing else in the library imports this package. Its operators follow these conventions:

- They take a DataFrame and, unless documented otherwise, return the same rows with additional columns.
- An output column replaces an input column of the same name. All other input columns pass through unchanged,
  regardless of their names.
- Null text is treated as an empty string. An empty DataFrame produces an empty result.
"""
