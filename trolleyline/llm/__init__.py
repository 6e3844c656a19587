"""Text corpus preparation for language model training: deduplication, filtering, scoring, mixing and tokenisation.

Nothing else in the library imports this package.
"""
