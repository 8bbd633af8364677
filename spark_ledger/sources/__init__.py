"""Readers and writers: Parquet tables, CSV extracts, typed tables, layouts, JDBC, JSON manifests."""
