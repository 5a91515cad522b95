"""Corpus preparation for language models: deduplication, filtering, mixing, tokens and formatting."""
