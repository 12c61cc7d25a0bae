"""Corpus jobs for language-model training data: scoring, deduplication, mixing, packing and scans."""
