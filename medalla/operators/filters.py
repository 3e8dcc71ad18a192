"""Optional filter sets of report parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_filters(df: DataFrame, filters: Mapping[str, Iterable] | None) -> DataFrame:
    """Each supplied parameter keeps rows whose column value is in its list (exact,
    case-sensitive). Absent or ``None`` parameters add no condition. The conditions are
    plain predicates, so they reach the Parquet scan as pushed filters."""
    for column, values in (filters or {}).items():
        if values is None:
            continue
        if isinstance(values, (str, bytes, int, float)):
            values = [values]
        vals = list(values)
        if column not in df.columns:
            raise ValueError(f"unknown filter column: {column}")
        df = df.filter(F.col(column).isin(vals))
    return df


def contains_ci(column: Column | str, text: str) -> Column:
    """Case-insensitive substring test (lower case of both; accents are not folded).
    A null column never matches."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(c).contains(text.lower())


def active_only(df: DataFrame, active_col: str = "is_active", deleted_col: str | None = "deleted_at") -> DataFrame:
    """Rows that are active and, when the table has one, not soft-deleted."""
    cond = F.col(active_col)
    if deleted_col and deleted_col in df.columns:
        cond = cond & F.col(deleted_col).isNull()
    return df.filter(cond)
