"""Prepare text corpora for language-model training: filtering, deduplication and packing."""
