"""Preparing text corpora for training language models: filters, deduplication, search, archives, packing."""
