"""Numbering rows in order inside very large groups without a single-task window.

A plain ``row_number() OVER (PARTITION BY file ORDER BY line)`` sends a whole file to one
task; one file may hold a third of all rows. Here the order column is cut into blocks of
``block_size`` consecutive values: each block is numbered by a window whose partitions
hold at most ``block_size`` rows, and each block's offset is a running sum over the
per-block counts (a small table: one row per block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalla.operators.sinks import scratch_path

DEFAULT_BLOCK = 1 << 17


def number_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    keep: Column,
    out_col: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row satisfying ``keep`` among the
    rows of its group that satisfy ``keep``, ordered by the integer ``order_col`` (which
    must be unique within a group). Rows failing ``keep`` get null."""
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size))).withColumn(
        "_kept", F.coalesce(keep, F.lit(False))
    )
    per_block = blocked.groupBy(*group_cols, "_blk").agg(F.count_if(F.col("_kept")).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *group_cols, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.sum(F.col("_kept").cast("long")).over(inside)
    numbered = blocked.join(offsets, [*group_cols, "_blk"], "left").withColumn(
        out_col, F.when(F.col("_kept"), (F.col("_off") + running).cast("int"))
    )
    return numbered.drop("_blk", "_kept", "_off")


def number_all(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... over all rows in ascending ``order`` (which tells all rows apart).

    Rows are dealt out by range and sorted, so no task holds them all; a row's number is its
    place in its partition plus the rows of the partitions before. Ranges may be cut
    differently if they are computed again, so the sorted rows are written first."""
    path = scratch_path(df.sparkSession, "ordered")
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).sortWithinPartitions(*order)
    ranged.withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).write.parquet(path)
    ordered = df.sparkSession.read.schema(f"{_ddl(df)}_part int, _place long").parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return ordered.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_place") + 1).drop("_part", "_place", "_start")


def _ddl(df: DataFrame) -> str:
    return "".join(f"`{name}` {kind}, " for name, kind in df.dtypes)


def unbroken_runs(rows: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """One row (*keys, run, first, last) per longest run of consecutive integers ``at`` that a
    key has; ``run`` numbers a key's runs from 1. Rows are distinct and keys not null.

    A run's ends are rows without a neighbour, found by joins on key and number, so a key with
    very many rows is spread over all tasks and only its ends are ordered."""
    def ends(step: int, name: str) -> DataFrame:
        neighbours = rows.select(*keys, (F.col(at) + step).alias(at))
        own = rows.select(*keys, at).join(neighbours, [*keys, at], "left_anti")
        return own.withColumn("run", F.row_number().over(Window.partitionBy(*keys).orderBy(at))).withColumnRenamed(at, name)

    return ends(1, "first").join(ends(-1, "last"), [*keys, "run"])
