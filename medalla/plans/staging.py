"""Staging builds: typed, selection-filtered, deduplicated rows of the four raw tables.

A raw row is staged when its instance has an active selection for its (year, domain)
whose pinned URL is empty or equals the URL of the row's download. Among selected rows
only the latest landing (largest raw_record_id) of each (download, instance,
record_hash) survives, which drops re-landed copies of a file row but never distinct
business rows. Text cells keep their spelling (empty becomes null), the year and the
Brazilian-notation measures are typed.

Plan shape: the selection test is evaluated once per distinct (download, instance,
year, domain) -- a small aggregate of four narrow columns -- and the raw table meets
the result in a broadcast semi join (its size is checked first), so raw rows are never
shuffled for it.
The only shuffle of raw rows is the dedup window, on (download_id, instance_key,
record_hash) with a map-side keep-one limit, after the rows were cut to the staging
columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.text import blank_to_null, br_number, record_hash, safe_year
from medalla.operators.dedup import keep_latest
from medalla.operators.joins import sized_broadcast
from medalla.sources.tables import TableSet

SELECTION_KEYS = ["instance_key", "ano_base", "tipo_microdados"]
FILE_KEYS = ["download_id", *SELECTION_KEYS]


def _domain(domain: spec.Domain | str) -> spec.Domain:
    return domain if isinstance(domain, spec.Domain) else spec.DOMAINS_BY_KEY[domain]


def active_selections(tables: TableSet) -> DataFrame:
    """Active selection rows (fixed-size configuration, safe to broadcast)."""
    return (
        tables["selections"]
        .filter(F.col("is_active"))
        .select(*SELECTION_KEYS, "configured_microdados_url")
    )


def eligible_files(tables: TableSet, raw: DataFrame) -> DataFrame:
    """Distinct (download_id, instance_key, ano_base, tipo_microdados) of ``raw`` that an
    active selection accepts. No download row means only unpinned selections match."""
    keys = raw.select(*FILE_KEYS).filter(F.col("instance_key").isNotNull()).distinct()
    urls = tables["file_downloads"].select("download_id", "microdados_url").distinct()
    sel = F.broadcast(active_selections(tables)).alias("s")
    k = keys.join(urls, "download_id", "left").alias("k")
    cond = [F.col(f"k.{c}") == F.col(f"s.{c}") for c in SELECTION_KEYS] + [
        F.col("s.configured_microdados_url").isNull()
        | (F.col("s.configured_microdados_url") == F.col("k.microdados_url"))
    ]
    return k.join(sel, cond, "left_semi").select(*[F.col(f"k.{c}").alias(c) for c in FILE_KEYS]).distinct()


def selected_rows(tables: TableSet, domain: spec.Domain | str) -> DataFrame:
    """Raw rows that pass the selection rule (all columns, repeats kept)."""
    d = _domain(domain)
    raw = tables[d.raw_table]
    eligible = tables.memo(f"eligible:{d.raw_table}", lambda: sized_broadcast(eligible_files(tables, raw)))
    return raw.join(eligible, FILE_KEYS, "left_semi")


def _typed(c: spec.StagingColumn) -> F.Column:
    if c.kind == "year":
        return safe_year(F.col(c.raw)).alias(c.name)
    if c.kind == "number":
        return br_number(F.col(c.raw)).alias(c.name)
    if c.kind == "null":
        return F.lit(None).cast("string").alias(c.name)
    return blank_to_null(F.col(c.raw)).alias(c.name)


def content_hash(columns: list[str]) -> F.Column:
    """SHA-256 of the canonical JSON of the given business columns (nulls kept, so null
    and empty text differ)."""
    return record_hash(columns)


def build_staging(tables: TableSet, domain: spec.Domain | str, dedup_on_content: bool = False,
                  lineage: Sequence[str] = ()) -> DataFrame:
    """The staging rows of one domain, computed from its raw table (lazy).

    By default the dedup key is the landed ``record_hash``, which covers the file row
    (row number and file name included): only re-landed copies of one file row collapse.
    With ``dedup_on_content`` the key is a hash of the business columns instead, so rows
    repeating the same business content within a download also collapse to the latest.
    ``lineage`` names raw columns to keep beside the staging columns.
    """
    d = _domain(domain)
    sources = sorted({c.raw for c in d.columns if c.kind != "null"})
    selected = selected_rows(tables, d)
    if dedup_on_content:
        business = [c for c in tables[d.raw_table].columns if c not in spec.LINEAGE_COLUMNS]
        selected = selected.withColumn("record_hash", content_hash(business))
    slim = selected.select(
        "download_id", "instance_key", "record_hash", "raw_record_id", "run_id",
        *[s for s in dict.fromkeys([*sources, *lineage]) if s not in ("download_id", "instance_key", "record_hash", "run_id")],
    )
    kept = keep_latest(slim, ["download_id", "instance_key", "record_hash"], "raw_record_id")
    return kept.select("raw_record_id", "run_id", "instance_key", *lineage, *[_typed(c) for c in d.columns])


def newest_staging(tables: TableSet, domain: spec.Domain | str) -> DataFrame:
    """Staging rows with their ``ano_base``, for each of these years only those of one file: of the
    successful downloads with staged rows, the one started last (then with the largest id).

    Which file counts is decided from one row per file, so older files' rows are dropped at
    the scan, before they would be deduplicated."""
    d = _domain(domain)
    raw = tables[d.raw_table]
    done = tables["file_downloads"].filter(F.col("status") == "success").select("download_id", "started_at").distinct()
    files = eligible_files(tables, raw).select("download_id", "ano_base", "tipo_microdados").distinct().join(done, "download_id")
    newest = files.groupBy("ano_base", "tipo_microdados").agg(F.max(F.struct("started_at", "download_id")).alias("_file"))
    chosen = newest.select("ano_base", "tipo_microdados", F.col("_file.download_id").alias("download_id"))
    rows = raw.join(sized_broadcast(chosen), ["download_id", "ano_base", "tipo_microdados"], "left_semi")
    return build_staging(tables.with_table(d.raw_table, rows), d, lineage=["ano_base"])


def staging(tables: TableSet, domain: spec.Domain | str) -> DataFrame:
    """Staging rows of a domain: the written staging table when one is bound to the
    table set under ``stg_<domain>``, else computed from raw."""
    d = _domain(domain)
    name = f"stg_{d.key}"
    if tables.is_bound(name):
        return tables[name].select(*d.staging_names)
    return build_staging(tables, d)


def all_staging(tables: TableSet) -> DataFrame:
    """The four staging tables in one relation, tagged with tipo_microdados; columns
    absent in a domain are null."""
    out = None
    for d in spec.DOMAINS:
        part = staging(tables, d).withColumn("tipo_microdados", F.lit(d.tipo))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def staged_counts(tables: TableSet, domain: spec.Domain | str, by: list[str] | None = None) -> DataFrame:
    """Staged rows of a domain per ``by`` columns of the raw rows (default run_id),
    without building the staging rows: the dedup keeps exactly one row per (download,
    instance, record_hash) among selected rows, so counting those distinct narrow keys
    gives the same number while shuffling only them. A written staging table bound to
    the set is counted directly."""
    d = _domain(domain)
    by = by or ["run_id"]
    if tables.is_bound(f"stg_{d.key}"):
        return staging(tables, d).groupBy(*by).agg(F.count(F.lit(1)).alias("staged"))
    return selected_rows(tables, d).groupBy(*by).agg(
        F.count_distinct("download_id", "instance_key", "record_hash").alias("staged"))


def staging_counts_by_run(tables: TableSet) -> DataFrame:
    """(run_id, tipo_microdados, staged) over the four domains."""
    parts = [staged_counts(tables, d).withColumn("tipo_microdados", F.lit(d.tipo)) for d in spec.DOMAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
