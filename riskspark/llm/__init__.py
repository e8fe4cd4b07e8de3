"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and storage.

Documents are DataFrames with an integer ``doc_id`` column and a string ``text`` column. Nothing else in the library
imports this package.
"""
