"""Scans, landed-file readers and set-based sinks."""
