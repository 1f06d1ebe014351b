"""Readers for PGN files and Parquet tables."""
