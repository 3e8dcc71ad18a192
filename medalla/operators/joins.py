"""Joins against small derived tables whose size Spark cannot estimate.

Catalyst estimates an aggregate or a filter over a big table as big, so a semi join
of raw rows against, say, "the files an active selection accepts" (a few rows per
file) is planned as a sort-merge join that shuffles every raw row -- skewed when one
file holds a large share. ``sized_broadcast`` counts the small side and
broadcasts it only when it is within a row bound; beyond the bound the side is returned
unchanged and AQE plans the join, splitting skewed partitions. Nothing is cached, so the
join always sees the rows that its tables hold when it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
