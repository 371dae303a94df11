"""Preparing text for language-model training: filtering, deduplication, mixing and packing.

Each module holds one operation over a table of documents (``doc_id``, ``text``, ``source``
and any further columns) or of embedding vectors, and a function that applies it with its
production settings to the tables in a folder.
"""
