"""Catalogue jobs: pick catalogue entries for instances and write download manifests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalla.operators.sequence import number_all, unbroken_runs
from medalla.operators.sinks import read_written, scratch_path
from medalla.plans.runs import domain_rank
from medalla.sources.report_payload import decode_catalog
from medalla.sources.tables import TableSet


class MissingCatalogEntries(RuntimeError):
    """Raised in strict mode when requested catalogue entries do not exist."""


def catalog_entries(tables: TableSet) -> DataFrame:
    """The catalogue as observed: distinct (ano_base, tipo_microdados, microdados_url)
    of fetched files, with its identity hash."""
    d = tables["file_downloads"].select("ano_base", "tipo_microdados", "microdados_url").distinct()
    return d.withColumn("catalog_hash", F.sha2(F.concat_ws("|", "ano_base", "tipo_microdados", "microdados_url"), 256))


def select_entries(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Match requests against the catalogue.

    ``requests`` has (instance_key, ano_base, tipo_microdados, microdados_url): a row
    with a URL is an explicit triple and must exist as is; a row without one asks for
    every catalogue URL of that year and domain. Each instance's result is ranked by
    year (numeric, newest first; non-numeric as 0), domain order and URL. Requests that
    match nothing come back with status 'missing' and a null URL.
    """
    r = requests.alias("r")
    c = catalog.alias("c")
    cond = (
        (F.col("r.ano_base") == F.col("c.ano_base")) & (F.col("r.tipo_microdados") == F.col("c.tipo_microdados"))
        & (F.col("r.microdados_url").isNull() | (F.col("r.microdados_url") == F.col("c.microdados_url")))
    )
    j = r.join(c, cond, "left")
    found = F.col("c.microdados_url").isNotNull()
    out = j.select(
        F.col("r.instance_key").alias("instance_key"), F.col("r.ano_base").alias("ano_base"),
        F.col("r.tipo_microdados").alias("tipo_microdados"), F.col("c.microdados_url").alias("microdados_url"),
        F.when(F.col("r.microdados_url").isNotNull(), "selected_downloads").otherwise("catalog_filter").alias(
            "selection_source"),
        F.when(found, "selected").otherwise("missing").alias("status"),
    ).distinct()
    w = Window.partitionBy("instance_key").orderBy(
        F.coalesce(F.col("ano_base").try_cast("int"), F.lit(0)).desc(), domain_rank(F.col("tipo_microdados")),
        F.col("microdados_url").asc_nulls_last(), F.col("ano_base"), F.col("tipo_microdados"),
        F.col("selection_source"))
    return out.withColumn("selection_rank", F.row_number().over(w).cast("int"))


def instance_requests(tables: TableSet) -> DataFrame:
    """What each instance asks for: one request per active selection, an explicit
    triple when the selection pins a URL, else its year and domain."""
    return tables["selections"].filter(F.col("is_active")).select(
        "instance_key", "ano_base", "tipo_microdados", F.col("configured_microdados_url").alias("microdados_url"))


def matrix_requests(tables: TableSet) -> DataFrame:
    """Requests as the full matrix of each instance's selected years and domains (for
    instances configured by lists rather than links): each instance's two short lists
    are exploded in turn, so no join multiplies rows."""
    from medalla.plans.runs import instance_config_assembly

    cfg = instance_config_assembly(tables).filter(F.col("selection_count") > 0)
    years = cfg.select("instance_key", F.explode("anos").alias("ano_base"), "tipos")
    return years.select("instance_key", "ano_base", F.explode("tipos").alias("tipo_microdados"),
                        F.lit(None).cast("string").alias("microdados_url"))


def select_catalog_entries(tables: TableSet, strict: bool = False, matrix: bool = False) -> DataFrame:
    """Catalogue entries each instance's active selections pick (or, with ``matrix``,
    every selected year crossed with every selected domain). In strict mode a request
    matching nothing raises ``MissingCatalogEntries`` naming year and domain (only the
    missing requests reach the driver)."""
    requests = matrix_requests(tables) if matrix else instance_requests(tables)
    out = select_entries(catalog_entries(tables), requests)
    if strict:
        missing = out.filter(F.col("status") == "missing").select("instance_key", "ano_base", "tipo_microdados").limit(20).collect()
        if missing:
            raise MissingCatalogEntries(", ".join(f"{m[0]}:{m[1]}/{m[2]}" for m in missing))
    return out


MANIFEST_FIELDS: Iterable[str] = (
    "ano_base", "content_type", "download_id", "microdados_url", "row_count", "selection_rank", "size_bytes",
    "source_file_name", "source_file_sha256", "status", "tipo_microdados",
)


def build_download_manifest(tables: TableSet) -> DataFrame:
    """One manifest per run: a JSON summary of its downloads (keys sorted, downloads by
    selection rank then id) and the SHA-256 of that exact text."""
    d = tables["file_downloads"].withColumn("row_count", F.col("row_count_raw"))
    item = F.struct(*[F.col(f) for f in sorted(MANIFEST_FIELDS)])
    g = d.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("selection_rank", "download_id", item.alias("item")))).alias("_d"),
        F.count(F.lit(1)).alias("download_count"),
        F.coalesce(F.sum("row_count_raw"), F.lit(0)).alias("row_count_total"),
    )
    doc = F.struct(
        F.col("download_count"),
        F.transform("_d", lambda x: x["item"]).alias("downloads"),
        F.col("row_count_total"),
        F.col("run_id"),
    )
    text = F.to_json(doc, {"ignoreNullFields": "false"})
    return g.select("run_id", "download_count", "row_count_total", text.alias("manifest_json"),
                    F.sha2(text, 256).alias("manifest_sha256"))


def catalog_selection_flags(tables: TableSet) -> DataFrame:
    """Every catalogue entry with ``is_selected``: whether some active selection of an
    instance asks for it (same year and domain, and same URL when the selection pins
    one), and how many instances do."""
    cat = catalog_entries(tables).alias("c")
    sel = F.broadcast(instance_requests(tables)).alias("r")
    cond = (
        (F.col("r.ano_base") == F.col("c.ano_base")) & (F.col("r.tipo_microdados") == F.col("c.tipo_microdados"))
        & (F.col("r.microdados_url").isNull() | (F.col("r.microdados_url") == F.col("c.microdados_url")))
    )
    j = cat.join(sel, cond, "left")
    return j.groupBy("c.ano_base", "c.tipo_microdados", "c.microdados_url", "c.catalog_hash").agg(
        F.count_distinct(F.col("r.instance_key")).alias("selecting_instances")).select(
        "ano_base", "tipo_microdados", "microdados_url", "catalog_hash",
        (F.col("selecting_instances") > 0).alias("is_selected"), "selecting_instances")


def selection_validation(tables: TableSet) -> DataFrame:
    """Problems in what instances ask for: a selected year absent from the catalogue,
    or a selected (year, domain) pair with no catalogue link (pinned URL included)."""
    req = instance_requests(tables)
    cat = catalog_entries(tables)
    years = cat.select("ano_base").distinct()
    no_year = req.join(years, "ano_base", "left_anti").select(
        "instance_key", "ano_base", "tipo_microdados", F.lit("year_not_in_catalog").alias("problem"))
    r = req.join(years, "ano_base", "left_semi").alias("r")
    c = cat.alias("c")
    cond = (
        (F.col("r.ano_base") == F.col("c.ano_base")) & (F.col("r.tipo_microdados") == F.col("c.tipo_microdados"))
        & (F.col("r.microdados_url").isNull() | (F.col("r.microdados_url") == F.col("c.microdados_url")))
    )
    no_link = r.join(c, cond, "left_anti").select(
        "instance_key", "ano_base", "tipo_microdados", F.lit("no_link_for_pair").alias("problem"))
    return no_year.unionByName(no_link).distinct()


LINK = ["ano_base", "tipo_microdados", "microdados_url"]


def link_history(tables: TableSet) -> DataFrame:
    """The periods in which the public catalogue listed each file link, from its captures.

    A period is an unbroken run of captures that list the link. Captures without any entry
    failed; they are left out and so end no period. ``gone_at`` is the first capture after the
    period, null while the link is still listed."""
    spark, captures = tables.spark, tables["catalog_captures"]
    path = scratch_path(spark, "catalog-entries")
    entries = decode_catalog(captures, "capture_id", "payload_json").select("capture_id", *LINK)
    entries.write.parquet(path)
    entries = read_written(spark, path, entries)
    read = captures.select("captured_at", "capture_id").join(entries.select("capture_id").distinct(), "capture_id", "left_semi")
    ordered = number_all(read.select("captured_at", "capture_id"), ["captured_at", "capture_id"], "at")
    periods = unbroken_runs(entries.join(ordered, "capture_id").select(*LINK, "at"), LINK, "at")

    def time(of: Column, name: str) -> DataFrame:
        return ordered.select(of.alias(f"_{name}"), F.col("captured_at").alias(name))

    times = periods.join(time(F.col("at"), "first_seen_at"), F.col("first") == F.col("_first_seen_at")).join(
        time(F.col("at"), "last_seen_at"), F.col("last") == F.col("_last_seen_at")).join(
        time(F.col("at") - 1, "gone_at"), F.col("last") == F.col("_gone_at"), "left")
    return times.select(*LINK, F.col("run").alias("period"), "first_seen_at", "last_seen_at",
                        (F.col("last") - F.col("first") + 1).alias("capture_count"), "gone_at")
