"""Decode the public report's compressed query result into catalogue entries.

A payload holds ``results[].result.data.dsr.DS[]``; each dataset has value dictionaries
(``ValueDicts``) and placeholders (``PH``) whose ``DM*`` members are lists of rows:

* a row with ``S`` sets the column schema (name ``N``, dictionary ``DN``) and clears
  the previous row;
* a row with ``C`` writes its values from index ``R`` (when given) or right-aligned
  (``len(S) - len(C)``); columns it does not write repeat the previous row;
* otherwise a row naming columns by ``N`` gives those values (others null);
* an integer value of a column with a dictionary is looked up in it; text values are
  trimmed and lose one pair of matching quotes.

Rows with a year, a domain and a URL become entries; repeats keep their first
occurrence. Rows of a member are numbered with posexplode, their values looked up in place,
and the repeat-previous rule is a ``last(..., ignorenulls)`` window per member, schema segment
and column, so every step is a built-in expression; one payload's rows are a small group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW = "map<string, variant>"
PAYLOAD_SCHEMA = (
    "struct<results: array<struct<result: struct<data: struct<dsr: struct<DS: array<struct<"
    f"PH: array<map<string, array<{ROW}>>>, ValueDicts: map<string, array<string>>>>>>>>>>"
)
SCHEMA_TYPE = "array<struct<N: string, DN: string>>"
INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _clean(text: Column) -> Column:
    t = F.trim(text)
    quoted = (F.length(t) >= 2) & (F.substring(t, 1, 1) == F.substring(t, -1, 1)) & F.substring(t, 1, 1).isin("'", '"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def decoded_rows(payloads: DataFrame, id_col: str = "capture_id", json_col: str = "payload") -> DataFrame:
    """One row per decoded report row: (id, order columns, values array<string>)."""
    j = payloads.select(F.col(id_col).alias("_id"), F.from_json(json_col, PAYLOAD_SCHEMA).alias("j"))
    res = j.select("_id", F.posexplode("j.results").alias("ri", "r"))
    ds = res.select("_id", "ri", F.posexplode("r.result.data.dsr.DS").alias("di", "ds"))
    ph = ds.select("_id", "ri", "di", F.col("ds.ValueDicts").alias("dicts"), F.posexplode("ds.PH").alias("pi", "ph"))
    members = ph.select("_id", "ri", "di", "dicts", "pi", F.posexplode(F.map_entries("ph")).alias("mi", "m")).filter(
        F.col("m.key").startswith("DM"))
    # The rows that set a schema are few, so each row finds its own among them without a window.
    heads = F.filter(
        F.transform("m.value", lambda row, k: F.struct(k.alias("k"), F.try_variant_get(row["S"], "$", SCHEMA_TYPE).alias("S"))),
        lambda head: head["S"].isNotNull())
    members = members.select("_id", "ri", "di", "pi", "mi", "dicts", "m", heads.alias("heads"))
    rows = members.select("_id", "ri", "di", "pi", "mi", "dicts", "heads", F.posexplode("m.value").alias("k", "row"))
    rows = rows.withColumn("seg", F.size(F.filter("heads", lambda head: head["k"] <= F.col("k")))).filter(F.col("seg") > 0)
    rows = rows.select(
        "_id", "ri", "di", "pi", "mi", "k", "seg", "dicts", "row",
        F.get("heads", F.col("seg") - 1)["S"].alias("schema"),
        F.try_variant_get(F.col("row")["C"], "$", "array<variant>").alias("C"),
        F.try_variant_get(F.col("row")["R"], "$", "int").alias("R"),
    )
    n = F.size("schema")
    start = F.greatest(F.lit(0), F.least(F.coalesce(F.col("R"), n - F.size("C")), n))
    named = F.transform("schema", lambda s: F.element_at(F.col("row"), s["N"]))
    has_named = F.exists(named, lambda v: v.isNotNull())
    # Per column: (set, value) -- set marks a column this row writes, even to null.
    cells = F.when(
        F.col("C").isNotNull(),
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(
            (i >= start) & (i < start + F.size("C")), F.struct(F.get(F.col("C"), i - start).alias("v")))),
    ).when(has_named, F.transform(named, lambda v: F.struct(v.alias("v"))))
    rows = rows.withColumn("cells", cells).filter(F.col("cells").isNotNull())
    cols = rows.select("_id", "ri", "di", "pi", "mi", "seg", "k", "dicts", "schema", F.posexplode("cells").alias("i", "cell"))
    v = F.col("cell.v")
    dn = F.get(F.col("schema"), F.col("i"))["DN"]
    dictionary = F.element_at(F.col("dicts"), dn)
    idx = F.try_variant_get(v, "$", "bigint")
    is_int = F.schema_of_variant(v).isin(*INT_TYPES)
    looked_up = F.when(is_int & dn.isNotNull() & (idx >= 0) & (idx < F.size(dictionary)),
                       F.get(dictionary, idx.cast("int")))
    text = F.coalesce(looked_up, F.try_variant_get(v, "$", "string"))
    # Values are looked up before rows are shuffled: a payload's dictionaries are about as large as the payload, and
    # would go along with each of its cells.
    member = ["_id", "ri", "di", "pi", "mi"]
    cols = cols.select(*member, "seg", "k", "i", F.when(F.col("cell").isNotNull(), F.transform(F.array(text), _clean)).alias("cell"))
    carry = Window.partitionBy(*member, "seg", "i").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = cols.withColumn("value", F.get(F.last("cell", ignorenulls=True).over(carry), F.lit(0)))
    return cols.groupBy(*member, "seg", "k").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]).alias("values"))


def decode_catalog(payloads: DataFrame, id_col: str = "capture_id", json_col: str = "payload") -> DataFrame:
    """Catalogue entries (id, position, ano_base, tipo_microdados, microdados_url) of each
    payload, in first-seen order, repeats dropped."""
    rows = decoded_rows(payloads, id_col, json_col)
    vals = rows.select(
        "_id", "ri", "di", "pi", "mi", "k",
        F.get(F.col("values"), 0).alias("ano_base"), F.get(F.col("values"), 1).alias("tipo_microdados"),
        F.get(F.col("values"), 2).alias("microdados_url"),
    ).filter(
        (F.coalesce(F.col("ano_base"), F.lit("")) != "")
        & (F.coalesce(F.col("tipo_microdados"), F.lit("")) != "")
        & (F.coalesce(F.col("microdados_url"), F.lit("")) != "")
    )
    w = Window.partitionBy("_id", "ano_base", "tipo_microdados", "microdados_url").orderBy("ri", "di", "pi", "mi", "k")
    first = vals.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    pos = Window.partitionBy("_id").orderBy("ri", "di", "pi", "mi", "k")
    return first.select(
        F.col("_id").alias(id_col), F.row_number().over(pos).alias("position"),
        "ano_base", "tipo_microdados", "microdados_url",
    )


class EmptyCatalog(RuntimeError):
    """Raised when a payload exposes no catalogue entry."""


def require_entries(entries: DataFrame, payloads: DataFrame, id_col: str = "capture_id") -> None:
    """Raise ``EmptyCatalog`` naming payloads that decoded to no entry."""
    empty = payloads.select(id_col).join(entries.select(id_col).distinct(), id_col, "left_anti").limit(20).collect()
    if empty:
        raise EmptyCatalog("no catalogue entries in: " + ", ".join(str(r[0]) for r in empty))
