"""Operators for preparing text corpora: fingerprints, language, quality, near-duplicates, mixing, packing and more."""
