"""Preparation of text corpora for language-model training: archives, extraction, de-duplication, packing, sharding."""
