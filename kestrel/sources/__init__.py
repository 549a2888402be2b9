"""Readers: declared table schemas, raw line formats and streaming sources."""
