"""Training data preparation for language models: filtering, deduplication, mixing and packing.

This subpackage uses the library's general helpers, but nothing else in the library depends on it.
"""
