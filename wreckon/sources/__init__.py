"""Readers for tables, ZIP archives and CSV files, and writers for results."""
