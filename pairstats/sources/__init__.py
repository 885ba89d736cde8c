"""Readers and writers for text files, CSV exports and tables."""
