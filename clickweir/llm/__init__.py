"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators accept null,
empty and very long strings, duplicate rows and empty tables, and any column they add replaces an input
column of the same name.
"""
