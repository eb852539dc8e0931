"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Unless documented otherwise, ``docs`` is a
DataFrame with an integer ``doc_id`` column and a string ``text`` column.
"""
