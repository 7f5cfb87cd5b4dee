"""Declared-schema scans, sinks and the shared work folder."""
