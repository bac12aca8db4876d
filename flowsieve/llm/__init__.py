"""Operators that turn a text corpus into training data for language models.

Each operator takes and returns DataFrames. It reads only the columns listed in its docstring, so other
columns may have any name. Null text is treated as empty. Each text is processed in full, so a
Python worker needs up to a few dozen bytes of memory per byte of the longest text.
``queries`` applies the operators to the tables in a data directory.
"""
