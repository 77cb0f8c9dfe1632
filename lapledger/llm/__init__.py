"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Each operator takes DataFrames and reads only
the specified columns, so other columns have no effect, regardless of their names.
"""
