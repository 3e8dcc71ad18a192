"""Text cleaning and typing expressions.

All helpers return Spark Columns built from built-in functions, so they stay inside
whole-stage code generation. The two Unicode folds (``normalize_name``, ``fold_key``)
need NFKD decomposition, which Spark has no built-in for; they are Arrow-batched pandas
UDFs and are meant for small distinct sets (file headers, distinct category values),
never for every data row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DECIMAL_TYPE = "decimal(28,6)"

# Whole-text patterns. Java's "$" also matches before a final newline, so the end of
# text is written as \z: '2024\n' is not a year.
YEAR_PATTERN = r"^[0-9]{1,4}\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
FOUR_DIGITS = r"^[0-9]{4}\z"

# Characters Python's str.strip() removes: every code point of the Basic Multilingual
# Plane that str.isspace() accepts.
WHITESPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty string becomes null; anything else, including spaces, is kept."""
    return F.nullif(_col(c), F.lit(""))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (tabs, newlines, Unicode spaces too) with
    a plain character-set trim, no regular expression."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def safe_year(c: Column | str) -> Column:
    """The text as int when it is 1 to 4 ASCII digits exactly (no trimming), else null."""
    c = _col(c)
    return F.when(c.rlike(YEAR_PATTERN), c.cast("int"))


def br_number(c: Column | str, dtype: str = DECIMAL_TYPE) -> Column:
    """Brazilian-notation number to decimal, null when it is not a number.

    Trim spaces, empty becomes null, every '.' is a thousands separator and is removed,
    ',' is the decimal mark. So '1.234,56' is 1234.56 and '12.5' is 125. Values whose
    integral part does not fit the decimal type become null rather than failing the job.
    """
    t = F.nullif(F.trim(_col(c)), F.lit(""))
    n = F.translate(F.translate(t, ".", ""), ",", ".")
    return F.when(n.rlike(NUMBER_PATTERN), n.try_cast(dtype))


def year_in_text(c: Column | str) -> Column:
    """First four consecutive digits in the text, or null when there are none."""
    return F.nullif(F.regexp_extract(_col(c), r"([0-9]{4})", 1), F.lit(""))


def file_name_from_url(url: Column | str, fallback: Column | str | None = None) -> Column:
    """Last segment of a URL's path; the fallback when the path has none."""
    path = F.regexp_extract(_col(url), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    last = F.nullif(F.element_at(F.split(path, "/"), -1), F.lit(""))
    return last if fallback is None else F.coalesce(last, _col(fallback))


def record_hash(cols: list[str], prefix: dict[str, Column] | None = None) -> Column:
    """SHA-256 hex of a canonical JSON object of the given columns (keys sorted).

    Null values are kept as JSON nulls so that a missing cell and an empty one differ.
    """
    items = dict(prefix or {})
    for name in cols:
        items[name] = F.col(name)
    pairs = []
    for key in sorted(items):
        pairs += [F.lit(key), items[key].cast("string")]
    return F.sha2(F.to_json(F.create_map(*pairs), {"ignoreNullFields": "false"}), 256)


def catalog_hash(ano: Column | str, tipo: Column | str, url: Column | str) -> Column:
    """SHA-256 hex of 'ano|tipo|url', the identity of a catalogue entry."""
    return F.sha2(F.concat_ws("|", _col(ano), _col(tipo), _col(url)), 256)


def _normalize_one(label: str | None) -> str | None:
    if label is None:
        return None
    text = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode("ascii")
    text = re.sub(r"[^a-z0-9]+", "_", text.lower().strip()).strip("_")
    return text or "coluna"


def _fold_one(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.strip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(StringType())
def normalize_name(labels: pd.Series) -> pd.Series:
    """Column-name rule: fold accents to ASCII, drop other non-ASCII, lower case, trim,
    runs outside [a-z0-9] become '_', strip '_' at both ends, empty becomes 'coluna'."""
    return labels.map(_normalize_one)


@F.pandas_udf(StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Comparison key of a category value: outer spaces trimmed, accents removed, lower case."""
    return values.map(_fold_one)


def normalize_name_py(label: str | None) -> str | None:
    """Driver-side twin of ``normalize_name`` for configuration values."""
    return _normalize_one(label)


def fold_key_py(value: str | None) -> str | None:
    """Driver-side twin of ``fold_key`` for configuration values."""
    return _fold_one(value)


def lenient_int(c: Column | str) -> Column:
    """Whitespace-trimmed text as int (sign allowed), null when it is not an integer."""
    return strip_ws(_col(c)).try_cast("int")


def first_present(*cols: Column | str) -> Column:
    """The first value that is neither null nor empty text."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def year_mentions(c: Column | str) -> Column:
    """Every year (19xx or 20xx, as a whole word) mentioned in a text, as array<string>."""
    return F.regexp_extract_all(_col(c), F.lit(r"\b(20\d{2}|19\d{2})\b"), 1)


def institution_codes(c: Column | str) -> Column:
    """Every institution acronym of the form IF followed by two or more capitals or
    digits (as a whole word), as array<string>."""
    return F.regexp_extract_all(_col(c), F.lit(r"\b(IF[A-Z0-9]{2,})\b"), 1)


# What may not stand next to a year or code in a text: letters, digits and underscores.
_IN_WORD = r"[\p{L}\p{N}_]"


def year_named(c: Column | str) -> Column:
    """The first year from 1900 to 2099 that stands alone in a text, as int, or null."""
    found = F.regexp_extract(_col(c), rf"(?<!{_IN_WORD})((?:19|20)[0-9]{{2}})(?!{_IN_WORD})", 1)
    return F.nullif(found, F.lit("")).cast("int")


def institution_named(c: Column | str) -> Column:
    """The first institution code (IF and two or more of A-Z and 0-9) that stands alone in a
    text, in capitals whatever its case there, or null."""
    found = F.regexp_extract(F.upper(_col(c)), rf"(?<!{_IN_WORD})(IF[A-Z0-9]{{2,}})(?!{_IN_WORD})", 1)
    return F.nullif(found, F.lit(""))


def parse_iso_utc(c: Column | str) -> Column:
    """ISO-8601 text to timestamp; text without an offset is read as UTC (the session
    time zone must be UTC). Null when the text does not parse."""
    t = strip_ws(_col(c))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
    )


def json_merge(left: Column | str, right: Column | str) -> Column:
    """Shallow merge of two JSON objects given as text; top-level keys of ``right`` win.
    Values are parsed as VARIANT, so nested objects and value types survive the merge.
    A null or unparsable side counts as an empty object."""
    m = "map<string,variant>"
    a = F.coalesce(F.from_json(_col(left), m), F.create_map().cast(m))
    b = F.coalesce(F.from_json(_col(right), m), F.create_map().cast(m))
    kept = F.map_filter(a, lambda k, _v: ~F.array_contains(F.map_keys(b), k))
    return F.to_json(F.map_concat(kept, b))
