"""Operators that turn a raw text corpus into training data for language models.

Operators read only the specified columns, so extra columns have no effect regardless of their
names. Null text is treated as empty, and empty input produces an empty result.
"""
