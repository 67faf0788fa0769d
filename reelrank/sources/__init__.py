"""Readers and writers for every table, file format and folder layout."""
