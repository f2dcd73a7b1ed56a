"""Corpus preparation for language-model training: de-duplication, filters, scoring, mixing, packing."""
