"""Readers and writers for table folders, scratch tables, CSV files and literal rows."""
