"""Ingestion, reporting and graph analytics for online chess games, built on PySpark."""

__version__ = "0.1.0"
