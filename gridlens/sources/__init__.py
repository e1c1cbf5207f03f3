"""Readers for landing tables, raw files, delimited text and JSON payloads."""
