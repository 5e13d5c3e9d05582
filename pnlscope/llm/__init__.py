"""Operators that prepare text corpora and embeddings for language-model training."""
