"""Prepare language model training data from web pages and documents.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, or a text column, and read no other
columns. Nothing else in the library depends on this package.
"""
