"""Operators that prepare text, vectors and crawl records for training language models."""
