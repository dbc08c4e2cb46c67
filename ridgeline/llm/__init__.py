"""Operators for preparing text corpora: filtering, deduplication, search and encoding."""
