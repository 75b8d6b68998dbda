"""Readers and writers for tables, raw files, file formats, shards and restart-safe outputs."""
