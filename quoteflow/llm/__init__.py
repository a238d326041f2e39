"""Corpus preparation for language-model training: filtering, de-duplication,
leak and secret scans, extraction, scoring and packing of text documents."""
