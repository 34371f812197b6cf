"""Readers and writers for tables, CSV files, streams and scratch storage."""
