"""Keep-one-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order``.

    Written as ``row_number() = 1`` so Spark plans a partial WindowGroupLimit before the
    shuffle: each map task already keeps a single row per key, so a key repeated many
    times costs one shuffled row per task, not one per repeat. Put a unique column last
    in ``order`` when ties must be deterministic; exact copies may tie freely.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rn", F.row_number().over(w)).filter(F.col("_keep_rn") == 1).drop("_keep_rn")


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order_col`` (nulls last)."""
    return keep_first(df, keys, [F.col(order_col).desc_nulls_last()])
