"""Operators for preparing training text: filtering, deduplication, mixing,
tokenising and formatting. Nothing else in the library imports this package."""
