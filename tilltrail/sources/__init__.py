"""Readers and writers for input tables, text files, input batches and stored result tables."""
