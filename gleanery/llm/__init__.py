"""Operators that prepare text for training language models.

They take DataFrames of documents with ``doc_id`` and ``text`` columns, and ignore all other columns
regardless of name. Each text is processed in full by a single task, so its length is limited only
by task memory. ``queries`` applies each operator to a directory of tables.

Nothing else in the library depends on this subpackage.
"""
