"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator returns every input
row, including duplicates, with its output columns added. Input columns of the same name are overwritten, and empty
input produces empty output. Nothing else in the library depends on this package.
"""
