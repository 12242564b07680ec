"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization.

This package depends on the library's general helpers; nothing else in the library imports it.
"""
