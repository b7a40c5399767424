"""Readers and writers: N-Triples lines, change feeds, stored query logs and answer files."""
