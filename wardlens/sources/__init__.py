"""Readers and writers for Parquet, CSV, published releases and merge-on-read tables."""
