"""Data sources and sinks: source files, published tables, catalogs and scratch storage."""
