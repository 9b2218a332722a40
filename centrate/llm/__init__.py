"""Text corpus preprocessing for language model training: filtering, deduplication, counting and packing.

A corpus is a DataFrame with an integer ``doc_id``, which identifies a document, and a string ``text``.
"""
