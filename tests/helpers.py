"""Small helpers to build table sets from rows made in the tests."""

from __future__ import annotations

from medalla.sources.tables import TableSet


def table_set(spark, frames: dict) -> TableSet:
    """A TableSet whose tables are the given DataFrames (no files involved)."""
    t = TableSet(spark, "/nonexistent-medalla-tables")
    for name, df in frames.items():
        t = t.with_table(name, df)
    return t


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")
