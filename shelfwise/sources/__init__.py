"""Readers and writers: raw extracts, layer tables, lookups and JDBC."""

from shelfwise.sources.tables import read_layer, read_raw, write_extract, write_layer

__all__ = ["read_layer", "read_raw", "write_extract", "write_layer"]
