"""Preparation of language-model training data: deduplication, packing, tokens, archives."""
