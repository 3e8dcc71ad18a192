"""Reproducible shuffle of a corpus into shards, by a Feistel permutation of global row numbers.

The permutation sends row number i of N to another number p below N. Shard p mod S at slot p div S holds the row.
So shards differ by one row at most, slots have no gaps, and where a row goes follows from its number alone,
without looking at other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import number_rows

_ROUNDS = 4
#: Steps tried at once before the walk that is long enough for any number.
_SHORT_WALK = 16


def permuted(number: Column, total: int, seed: int) -> Column:
    """A permutation of 0 … total - 1, as a column expression.

    A Feistel network permutes the square of side ceil(sqrt(total)), which exceeds `total` by about twice its
    root at most. A number that lands outside goes through the network again until it is inside (cycle walking).
    A walk visits no outside number twice, so their count bounds its length.
    """
    side = math.isqrt(max(total - 1, 0)) + 1
    outside = side * side - total

    def mixed(value: Column) -> Column:
        left, right = F.floor(value / side).cast("long"), F.pmod(value, F.lit(side))
        for turn in range(_ROUNDS):
            left, right = right, F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(turn)), F.lit(side)), F.lit(side))
        return left * side + right

    def walked(value: Column, steps: int) -> Column:
        on = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), value, lambda at, _: F.when(at < total, at).otherwise(mixed(at)))
        return F.when(value < total, value).otherwise(on)

    # Integers above 2^53 would lose digits in a division of doubles; a table has far fewer rows.
    out = mixed(number)
    if outside:
        out = walked(out, min(outside, _SHORT_WALK))
    if outside > _SHORT_WALK:
        out = walked(out, outside)
    return out


def assign_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds `shard` (0 … shards - 1) and `slot` (0, 1, … in each shard) to every row.

    Row numbers follow `order_by`, nulls first, so the same rows get the same places however they are stored.
    Rows equal in `order_by` get different slots; which of them gets which depends on their stored order. No rows
    give no rows. Pass keys and sizes rather than texts, and join or write the texts by the result. The input may
    not have columns named `shard` or `slot`.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    numbered = number_rows(rows, order_by, "_number")
    total = numbered.count()
    place = permuted(F.col("_number"), total, seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_number", "_place")
    )
