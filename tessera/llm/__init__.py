"""Operators that prepare text, conversations, pages and vectors for training language models.

Nothing outside this package imports it.
"""
