"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. ``README.md`` in this folder describes the operators.
"""
