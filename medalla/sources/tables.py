"""Access to a folder of Parquet tables by name.

A ``TableSet`` is the unit every job receives: it reads ``<base>/<name>.parquet`` lazily
and memoizes the DataFrame objects (not the data), so jobs composed in one session share
one logical scan per table and Catalyst prunes columns and pushes filters for each use.
Known schemas can be given up front: no footer is read to infer them, and a table
folder that holds no data files yet reads as an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableSet:
    """Named Parquet tables under one base path (a folder, a bucket prefix, ...)."""

    def __init__(self, spark: SparkSession, base: str, suffix: str = ".parquet",
                 schemas: Mapping[str, StructType] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.suffix = suffix
        self.schemas = dict(schemas or {})
        self._frames: dict[str, DataFrame] = {}
        self._overrides: dict[str, DataFrame] = {}
        self._memo: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}{self.suffix}"

    def memo(self, key: str, build) -> DataFrame:
        """A derived DataFrame computed once per table set (e.g. a size-checked
        broadcast side shared by several parts of one job)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def is_bound(self, name: str) -> bool:
        """Whether ``name`` was bound to a DataFrame with ``with_table``."""
        return name in self._overrides

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame."""
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._frames:
            reader = self.spark.read
            if name in self.schemas:
                reader = reader.schema(self.schemas[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    __getitem__ = table

    def with_table(self, name: str, df: DataFrame) -> "TableSet":
        """A copy of this set where ``name`` resolves to ``df`` (e.g. a written staging table)."""
        out = TableSet(self.spark, self.base, self.suffix, self.schemas)
        out._frames = dict(self._frames)
        out._overrides = dict(self._overrides)
        out._overrides[name] = df
        return out
