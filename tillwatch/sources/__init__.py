"""Readers for stored tables, the landing folder, text files, workbooks and databases."""
