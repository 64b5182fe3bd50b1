"""Preparing text corpora for language-model training: filtering, duplicate removal, scans, tokens, archives."""
