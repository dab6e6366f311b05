"""Readers and writers: source tables, key lists, delimited text, axiom lines."""
