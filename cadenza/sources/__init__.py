"""Readers and writers: catalogue tables, delimited files, lookup responses."""
