"""Idempotent writers for files, chunk stores, key-value hashes, document indexes and JDBC tables."""
