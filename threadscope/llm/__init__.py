"""Preparation of training corpora: documents, web pages and embeddings at any size."""
