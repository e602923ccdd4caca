"""Operators for preparing text corpora: filtering, deduplication, redaction,
tokenisation, formatting and shuffling of documents and conversations."""
