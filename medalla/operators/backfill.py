"""Backfill helpers for metadata tables: mint readable keys for rows that lack one and
propagate child status to parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slug(c: Column | str, empty: str = "item") -> Column:
    """Lower-case slug: runs of characters other than letters and digits become '_'."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(F.regexp_replace(F.lower(F.trim(col)), r"[^\p{L}\p{N}]+", "_"), r"^_+|_+$", "")
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(empty))


def mint_keys(df: DataFrame, key_col: str, base: Column, order: Sequence[Column],
              taken: DataFrame | None = None) -> DataFrame:
    """Fill null ``key_col`` values with keys made from ``base``: the first row of a base
    gets the slug itself, later ones ``slug_02``, ``slug_03``... in ``order``. Numbers
    start after those that existing keys (``taken``, one column named like ``key_col``, or
    the non-null keys of ``df``) or other bases already end with, so no key is given twice.
    The numbering window is partitioned by slug, so each task holds one base's rows."""
    existing = (taken if taken is not None else df.filter(F.col(key_col).isNotNull()).select(key_col)).select(
        F.col(key_col).alias("_slug"))
    need = df.filter(F.col(key_col).isNull()).withColumn("_slug", slug(base))
    numbered_key = r"^(.*)_(\d{2,})$"
    numbers = existing.unionByName(need.select("_slug")).filter(F.col("_slug").rlike(numbered_key)).select(
        F.regexp_extract("_slug", numbered_key, 1).alias("_slug"),
        F.regexp_extract("_slug", numbered_key, 2).try_cast("bigint").alias("_n"))
    used = existing.withColumn("_n", F.lit(1).cast("bigint")).unionByName(numbers)
    high = used.groupBy("_slug").agg(F.max("_n").alias("_high"))
    w = Window.partitionBy("_slug").orderBy(*order)
    numbered = need.join(high, "_slug", "left").withColumn(
        "_i", F.row_number().over(w) + F.coalesce(F.col("_high"), F.lit(0)))
    minted = numbered.withColumn(key_col, F.when(F.col("_i") == 1, F.col("_slug")).otherwise(
        F.format_string("%s_%02d", "_slug", "_i"))).drop("_slug", "_high", "_i")
    return df.filter(F.col(key_col).isNotNull()).unionByName(minted.select(*df.columns))


def propagate_status(parents: DataFrame, children: DataFrame, key: str, flag: str,
                     out: str | None = None) -> DataFrame:
    """Set each parent's ``flag`` to whether any of its children has ``flag`` true (false
    when it has none); the child side is aggregated before the join."""
    agg = children.groupBy(key).agg(F.bool_or(F.col(flag)).alias("_any"))
    return parents.join(agg, key, "left").withColumn(out or flag, F.coalesce("_any", F.lit(False))).drop("_any")
