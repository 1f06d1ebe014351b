"""Ingestion and analytics for large chess-game corpora on PySpark."""

__version__ = "0.1.0"
