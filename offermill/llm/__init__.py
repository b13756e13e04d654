"""Prepare a text corpus for training language models.

The operators take a table of documents with an integer ``doc_id`` and a ``text``. Nothing else in
the library depends on this package.
"""
