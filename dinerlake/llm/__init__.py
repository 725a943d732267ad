"""Preparing text corpora for training language models: deduplication, filtering, redaction, mixing, encoding."""
