"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents; :mod:`ordersmith.llm.queries` has the
ready-made jobs.  Nothing outside this package imports it.
"""
