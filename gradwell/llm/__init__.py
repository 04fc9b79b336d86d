"""Preparation of language-model training text: extraction, deduplication, filtering, packing."""
