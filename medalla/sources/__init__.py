"""Readers: Parquet table sets and fetched CSV files held as physical lines."""

from medalla.sources.tables import TableSet

__all__ = ["TableSet"]
