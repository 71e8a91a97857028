"""Operators for preparing language-model training data: scoring, de-duplication, encoding, sharding."""
