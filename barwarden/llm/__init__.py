"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing outside this package imports it.
"""
