"""Scans of stored pages and records, and the file sinks."""
