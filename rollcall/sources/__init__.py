"""Readers and writers: landing tables, lookups, detail text and workbooks."""
