"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with its own options and outputs; ``jobs`` applies
them to the tables of a data folder.  Nothing outside this package imports it.
"""
