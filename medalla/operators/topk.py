"""Top-k and bounded results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``. Planned as TakeOrderedAndProject: each task keeps
    its own k best rows and only those reach the final merge."""
    return df.orderBy(*order).limit(k)


def bounded(df: DataFrame, n: int, flag: str = "truncated") -> DataFrame:
    """At most ``n`` rows of ``df`` plus a column telling whether more rows existed.

    Only ``n + 1`` rows are ever produced upstream (a limit), so the flag costs at most
    one extra row; the final count runs over that bounded set.
    """
    from pyspark.sql import Window

    head = df.limit(n + 1).withColumn("_bounded_rn", F.monotonically_increasing_id())
    w = Window.orderBy("_bounded_rn")
    numbered = head.withColumn("_bounded_pos", F.row_number().over(w)).withColumn(
        flag, F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))) > F.lit(n)
    )
    return numbered.filter(F.col("_bounded_pos") <= n).drop("_bounded_rn", "_bounded_pos")
