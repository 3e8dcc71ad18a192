"""Data checks that stand in for database constraints: uniqueness, references, and the
turning of check counts into named failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    """Key values that occur more than once: (check_name, key_value, occurrences).
    key_value joins the key fields with '|', a null field written as empty text."""
    kv = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(check_name).alias("check_name"), kv.alias("key_value"), "occurrences")
    )


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 check_name: str) -> DataFrame:
    """One row: how many child rows point to a key absent from the parent (null keys
    count as orphans). Child keys are counted per key first (combined map-side), so the
    anti join sees one row per distinct key however many rows share it."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    per_key = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_key.join(parents, F.col("_ck") == F.col("_pk"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")).select(
        F.lit(check_name).alias("check_name"), "orphans"
    )


def failures(checks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot a one-row-of-counts frame into (check_name, count) rows with count > 0."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("count")) for n in names])
    )
    return checks.select(stacked.alias("c")).select("c.check_name", "c.count").filter(F.col("count") > 0)


def count_checks(df: DataFrame, keys: Sequence[str], preds: Mapping[str, Column],
                 total: str | None = None) -> DataFrame:
    """Counts of rows violating each predicate per key (``SUM(CASE WHEN p ...)``)."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.sum(F.when(p, 1).otherwise(0)).cast("bigint").alias(n) for n, p in preds.items()]
    return df.groupBy(*keys).agg(*aggs)
