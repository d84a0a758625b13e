"""Ingest source files into raw tables and export extracts from them."""
