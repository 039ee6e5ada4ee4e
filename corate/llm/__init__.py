"""Operators that prepare text collections for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``) or of embeddings or web pages, and
the job that applies it to a folder of tables. Nothing else in the library depends on this package.
"""
