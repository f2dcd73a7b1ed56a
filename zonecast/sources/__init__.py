"""Readers and writers: raw tables, ingest jobs and the CSV hand-off."""
