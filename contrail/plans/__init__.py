"""Whole reports: query functions over the tables, and file-to-file jobs."""
