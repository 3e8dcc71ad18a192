"""Category cleansing: map raw spellings to known canonical values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.text import fold_key, fold_key_py
from medalla.sources.tables import TableSet


def known_values_frame(tables: TableSet, known: Mapping[str, Sequence[str]],
                       synonyms: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """(column_name, key, canonical_value) for the known values and synonyms, keyed by
    their folded spelling. Fixed configuration, built on the driver."""
    rows = []
    for column, values in known.items():
        for v in values:
            rows.append((column, fold_key_py(v), v))
        for alias, v in synonyms.get(column, {}).items():
            rows.append((column, fold_key_py(alias), v))
    return tables.spark.createDataFrame(rows, "column_name string, key string, canonical_value string").dropDuplicates(
        ["column_name", "key"])


def canonicalize_categories(tables: TableSet, table: str = "enrol_src",
                            known: Mapping[str, Sequence[str]] = spec.KNOWN_CATEGORIES,
                            synonyms: Mapping[str, Mapping[str, str]] = spec.CATEGORY_SYNONYMS) -> DataFrame:
    """Per (column, raw spelling): its canonical value (null when none matches) and
    row count. Spellings are counted first, so the accent fold runs once per distinct
    spelling rather than once per row; the known-value table is tiny and broadcast."""
    raw = tables[table]
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in known
    ])).alias("c")).select("c.column_name", "c.raw_value").filter(F.col("raw_value").isNotNull())
    counts = cells.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counts.withColumn("key", fold_key(F.col("raw_value")))
    kv = F.broadcast(known_values_frame(tables, known, synonyms))
    return keyed.join(kv, ["column_name", "key"], "left").select("column_name", "raw_value", "canonical_value", "rows")


def apply_canonical(df: DataFrame, column: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical value using a (column_name, raw_value,
    canonical_value) mapping such as the output of ``canonicalize_categories``."""
    m = mapping.filter(F.col("column_name") == column).select(
        F.col("raw_value").alias("_raw"), F.col("canonical_value").alias("_canon"))
    j = df.join(m, df[column] == m["_raw"], "left")
    return j.withColumn(out or column, F.col("_canon")).drop("_raw", "_canon")
