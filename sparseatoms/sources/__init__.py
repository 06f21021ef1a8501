"""Readers and writers for text matrices, cell and atom files, and batch-updated tables."""
