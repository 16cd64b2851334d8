"""Readers and writers for file trees, catalogues, metrics and stored tables."""
