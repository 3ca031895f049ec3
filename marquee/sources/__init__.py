"""Readers and writers: declared table schemas, CSV, text extracts, collections."""
