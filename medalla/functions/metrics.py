"""Measure expressions: decimal sums, percentages, ratios and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_decimal(c: Column | str, dtype: str = DECIMAL_TYPE) -> Column:
    """SUM kept in the measure's decimal type. Nulls are ignored; all-null groups give
    null. With ANSI mode an overflow fails the job instead of wrapping."""
    return F.sum(_col(c)).cast(dtype)


def coalesce_zero(c: Column | str, dtype: str | None = None) -> Column:
    """Null becomes 0 (KPI cards show 0 when nothing qualifies)."""
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    out = F.coalesce(_col(c), zero)
    return out if dtype is None else out.cast(dtype)


def pct(part: Column | str, total: Column | str, scale: int = 2,
        dtype: str = "decimal(5,2)") -> Column:
    """round(100 * part / total, scale), half away from zero; null when total is 0 or null."""
    num = _col(part).cast("decimal(20,0)") * F.lit(100)
    den = F.nullif(_col(total).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(num / den, scale).cast(dtype)


def ratio(num: Column | str, den: Column | str, scale: int = 2,
          dtype: str = "decimal(20,2)") -> Column:
    """round(num / den, scale), half away from zero; null when den is 0 or null."""
    d = F.nullif(_col(den), F.lit(0))
    return F.round(F.try_divide(_col(num), d), scale).cast(dtype)


def exact_ratio(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """factor * num / den to 2 places, half away from zero, from whole numbers, so that no
    intermediate rounding moves a half; null when den is 0 or null. For values with up to 6
    places."""
    def whole(c: Column | str) -> Column:
        return (_col(c).cast(DECIMAL_TYPE) * F.lit(1_000_000)).cast("decimal(34,0)")

    size = F.nullif(F.abs(whole(den)), F.lit(0).cast("decimal(34,0)"))
    hundredths = F.call_function("div", F.abs(whole(num)) * F.lit(200 * factor) + size, size * F.lit(2))
    return (F.when((_col(num) < 0) != (_col(den) < 0), -hundredths).otherwise(hundredths) * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(28,2)")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds, rounded half up; null while end is null."""
    micros = (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("decimal(20,0)")
    return F.round(micros / F.lit(1000000), 0).cast("bigint")
