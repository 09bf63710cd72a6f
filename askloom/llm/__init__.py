"""Operators that turn raw documents and conversations into training data for language models.

Unless documented otherwise, an operator reads the ``text`` column, treats null as an empty string, returns
one row per input row (including duplicates), and appends its output columns. Existing columns with
the same name are replaced, as in ``withColumns``. Empty input produces an empty result.
"""
