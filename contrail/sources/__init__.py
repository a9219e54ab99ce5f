"""Readers and writers: parquet tables, landed CSV/TSV/JSON files, catalog tables."""

from contrail.sources.tables import read_table

__all__ = [
    "read_table",
    
    
]
