"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` has
one function per named query over the tables of a folder. Nothing else in the
library depends on this sub-package.
"""
