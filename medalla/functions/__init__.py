"""Scalar Column -> Column helpers (JVM-side expressions unless noted)."""

from medalla.functions.metrics import (
    coalesce_zero,
    duration_seconds,
    pct,
    ratio,
    sum_decimal,
)
from medalla.functions.text import (
    blank_to_null,
    br_number,
    catalog_hash,
    file_name_from_url,
    first_present,
    fold_key,
    institution_codes,
    json_merge,
    lenient_int,
    normalize_name,
    parse_iso_utc,
    record_hash,
    safe_year,
    strip_ws,
    year_in_text,
    year_mentions,
)

__all__ = [
    "blank_to_null",
    "br_number",
    "catalog_hash",
    "coalesce_zero",
    "duration_seconds",
    "file_name_from_url",
    "first_present",
    "fold_key",
    "institution_codes",
    "json_merge",
    "lenient_int",
    "normalize_name",
    "parse_iso_utc",
    "pct",
    "ratio",
    "record_hash",
    "safe_year",
    "strip_ws",
    "sum_decimal",
    "year_in_text",
    "year_mentions",
]
