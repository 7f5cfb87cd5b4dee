"""Structured Streaming: landing arriving files and incremental validation."""
