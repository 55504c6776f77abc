"""Preparing text corpora for language-model training: duplicates, scores, mixing and tokens."""
