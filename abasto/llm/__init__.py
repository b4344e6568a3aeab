"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, operators return one row per input row, identical results for duplicate rows, and an
empty result for empty input. Extra input columns may have any name without affecting the result;
one with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""
