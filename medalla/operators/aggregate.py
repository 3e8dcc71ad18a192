"""Grouping operators: counts and decimal sums by dimensions, filtered counts, KPIs and
one-pass multi-rollups.

Every grouping here is a hash aggregate with a partial (map-side) step, so a hot key
such as one institution holding a large share of rows is combined inside each map task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.functions.metrics import DECIMAL_TYPE


def _sum_exprs(sums: Mapping[str, str] | None, dtype: str) -> list[Column]:
    return [F.sum(F.col(src)).cast(dtype).alias(out) for out, src in (sums or {}).items()]


def rollup_by(
    df: DataFrame,
    dims: Sequence[str],
    count_name: str | None = None,
    sums: Mapping[str, str] | None = None,
    dtype: str = DECIMAL_TYPE,
) -> DataFrame:
    """One row per distinct ``dims`` (nulls form their own group) with a row count and
    decimal sums ``{output: source column}``. Sums ignore nulls and are null when every
    value of the group is null."""
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs += _sum_exprs(sums, dtype)
    return df.groupBy(*dims).agg(*aggs)


def reaggregate(
    df: DataFrame,
    dims: Sequence[str],
    sums: Mapping[str, str],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Re-aggregate an aggregate to coarser ``dims``: ``{output: source}`` sums, each
    cast back to the source column's type unless ``types`` says otherwise."""
    types = dict(types or {})
    src_types = dict(df.dtypes)
    aggs = [F.sum(F.col(src)).cast(types.get(out, src_types[src])).alias(out) for out, src in sums.items()]
    return df.groupBy(*dims).agg(*aggs)


def count_where(df: DataFrame, keys: Sequence[str], preds: Mapping[str, Column],
                total: str | None = None) -> DataFrame:
    """Filtered counts ``COUNT(*) FILTER (WHERE p)`` for many predicates in one pass."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(p).alias(name) for name, p in preds.items()]
    return df.groupBy(*keys).agg(*aggs)


def kpis(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Global aggregate: exactly one row, even when ``df`` is empty."""
    return df.agg(*[e.alias(name) for name, e in exprs.items()])


def grouping_sets(
    df: DataFrame,
    base_dims: Sequence[str],
    sets: Mapping[str, Sequence[str]],
    sums: Mapping[str, str],
    label: str = "rollup",
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Several rollups of ``df`` in one pass (one Expand, one shuffle).

    ``sets`` maps a rollup name to its extra dimensions; every set also groups by
    ``base_dims``. Dimensions outside a set are null in its rows, and ``label`` names the
    set. Sets are told apart by ``grouping_id()``, so data nulls never mix with the
    nulls that mark an absent dimension.
    """
    extra: list[str] = []
    for dims in sets.values():
        for d in dims:
            if d not in extra and d not in base_dims:
                extra.append(d)
    all_dims = [*base_dims, *extra]
    n = len(all_dims)
    gid_to_name = {}
    for name, dims in sets.items():
        present = set(base_dims) | set(dims)
        gid = 0
        for i, d in enumerate(all_dims):
            if d not in present:
                gid |= 1 << (n - 1 - i)
        gid_to_name[gid] = name
    spec = [[F.col(d) for d in (*base_dims, *dims)] for dims in sets.values()]
    src_types = dict(df.dtypes)
    types = dict(types or {})
    aggs = [F.sum(F.col(src)).cast(types.get(out, src_types[src])).alias(out) for out, src in sums.items()]
    aggs.append(F.grouping_id().alias("_gid"))
    grouped = df.groupingSets(spec, *[F.col(d) for d in all_dims]).agg(*aggs)
    name_map = F.create_map(*[x for gid, name in gid_to_name.items() for x in (F.lit(gid), F.lit(name))])
    return grouped.select(
        F.element_at(name_map, F.col("_gid").cast("int")).alias(label),
        *all_dims,
        *sums.keys(),
    )
