"""Operators for large text corpora: de-duplication, filtering, tokens, packing, archives."""
