"""Readers: Parquet tables with fixed schemas and delimited text files."""
from chemtab.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
