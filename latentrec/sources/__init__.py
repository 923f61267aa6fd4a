"""Readers with explicit schemas for stored tables and delimited text files."""
