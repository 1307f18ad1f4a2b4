"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and a ``run_*``
function that applies it to the stored tables of a folder.  Nothing outside
this package imports it.
"""
