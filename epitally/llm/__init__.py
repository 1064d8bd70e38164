"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and tokenization.

Each module provides one operator, which takes and returns DataFrames, and a job that applies it to a data directory.
Nothing else in the library depends on this subpackage.
"""
