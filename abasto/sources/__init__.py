"""Readers for tables, workbooks and CSV files, and writers that publish atomically."""
