"""Readers and writers: provider export files, canonical series files, statistics tables."""
