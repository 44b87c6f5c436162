"""Operators that prepare text for training language models.

Each module is one operator on a table of documents (or pages, or archive
records). Nothing outside this package imports it.
"""
