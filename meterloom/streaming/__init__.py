"""Structured Streaming versions of the ingest and the export preparation.

Both are exactly-once over restarts: the stream's checkpoint records which input files were
consumed, and every batch writes only to folders named by its batch id (or rewrites whole
output buckets from the raw rows kept so far), so a replayed batch overwrites the same output.
"""
