"""Preparation of text corpora for language-model training: filters, duplicates, privacy, tokens, packing."""
