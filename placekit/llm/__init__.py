"""Preparation of training text: quality, deduplication, tokenization and packing of documents."""
