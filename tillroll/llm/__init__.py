"""Preparing text corpora for language-model training: tokens, packing, filtering and deduplication."""
