"""Readers and writers: the given tables, feed files and stored tables."""
