"""Readers for tables, text files and streams."""
