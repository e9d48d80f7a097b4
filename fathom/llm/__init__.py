"""Corpus preparation for language-model training: text, pages and embeddings at scale."""
