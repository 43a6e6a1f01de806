"""Corpus preparation for language-model training: cleaning, de-duplication, scanning and encoding of text."""
