"""Text corpus preparation for language models: filtering, deduplication, scans and token files.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Extra
columns may have any name. Operators that return the documents pass these columns through, unless a
name collides with a result column, which takes precedence. Empty inputs produce empty results.

This subpackage uses the library's general helpers. Nothing else in the library depends on it.
"""
