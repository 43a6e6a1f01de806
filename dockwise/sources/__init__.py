"""Readers and writers: declared schemas for every input and hand-off file."""
