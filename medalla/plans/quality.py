"""Quality, reconciliation and monitoring jobs over the raw, staging and curated layers.

Counts are built with filtered aggregates in one pass per table and joined on small
per-run results; raw rows are never joined to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.text import FOUR_DIGITS, year_in_text
from medalla.operators.checks import count_checks, duplicate_keys, failures, orphan_count
from medalla.operators.joins import sized_broadcast
from medalla.plans import curated
from medalla.plans.staging import selected_rows, staged_counts
from medalla.sources.tables import TableSet


def raw_union(tables: TableSet, columns: list[str]) -> DataFrame:
    """The given lineage columns of the four raw tables, stacked (repeats kept)."""
    out = None
    for d in spec.DOMAINS:
        part = tables[d.raw_table].select(*columns)
        out = part if out is None else out.unionByName(part)
    return out


def latest_run(tables: TableSet, table: str | None = None) -> str | None:
    """The successful load run that finished last (then started last, then the greatest run_id); with
    ``table``, among runs that have rows in it. None when there is no such run."""
    runs = tables["load_runs"].filter(F.col("status") == "success").select("run_id", "finished_at", "started_at")
    if table is not None:
        runs = runs.join(tables[table].select("run_id").distinct(), "run_id", "left_semi")
    first = runs.orderBy(F.col("finished_at").desc_nulls_last(), F.col("started_at").desc_nulls_last(), F.col("run_id").desc()).first()
    return first["run_id"] if first else None


def _only_run(tables: TableSet, run_id: str | None, names: Sequence[str]) -> TableSet:
    """The table set with the named tables cut to one run. The run is a literal, so the filter
    reaches the scan and skips other runs' partitions and row groups."""
    for name in names:
        tables = tables.with_table(name, tables[name].filter(F.col("run_id") == F.lit(run_id)))
    return tables


def raw_counts_by_run(tables: TableSet) -> DataFrame:
    """(run_id, raw_<domain> ...) wide counts of raw rows per run, repeats counted."""
    parts = [
        tables[d.raw_table].groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).withColumn("d", F.lit(d.key))
        for d in spec.DOMAINS
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("run_id").pivot("d", [d.key for d in spec.DOMAINS]).agg(F.sum("n"))


def staged_counts_by_run(tables: TableSet) -> DataFrame:
    """(run_id, <domain> ...) wide counts of staged rows per run."""
    parts = [
        staged_counts(tables, d).withColumnRenamed("staged", "n").withColumn("d", F.lit(d.key))
        for d in spec.DOMAINS
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("run_id").pivot("d", [d.key for d in spec.DOMAINS]).agg(F.sum("n"))


def run_quality_checks(tables: TableSet) -> DataFrame:
    """One wide row of layer counts per load run: raw and staged rows per domain, their
    totals, curated enrolments and quarantined rows (0 when missing)."""
    keys = [d.key for d in spec.DOMAINS]
    raw = raw_counts_by_run(tables).select("run_id", *[F.col(k).alias(f"raw_{k}") for k in keys])
    stg = staged_counts_by_run(tables).select("run_id", *[F.col(k).alias(f"staging_{k}") for k in keys])
    if tables.is_bound("enrolment_dashboard_table"):
        cur = curated.enrolment_dashboard_table(tables).groupBy("run_id").agg(
            F.sum("matriculas").alias("curated_enrolment"))
    else:
        # Built from the same staging rows, the fast table's enrolments per run are the
        # staged enrolment rows of the run.
        cur = stg.select("run_id", F.col("staging_enrolment").alias("curated_enrolment"))
    q = tables["quarantine"].groupBy("run_id").agg(F.count(F.lit(1)).alias("quarantine_rows"))
    runs = tables["load_runs"].select("run_id")
    j = runs.join(raw, "run_id", "left").join(stg, "run_id", "left").join(cur, "run_id", "left").join(q, "run_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "run_id",
        *[z(f"raw_{k}").alias(f"raw_{k}") for k in keys],
        sum((z(f"raw_{k}") for k in keys[1:]), z(f"raw_{keys[0]}")).alias("raw_total"),
        *[z(f"staging_{k}").alias(f"staging_{k}") for k in keys],
        sum((z(f"staging_{k}") for k in keys[1:]), z(f"staging_{keys[0]}")).alias("staging_total"),
        z("curated_enrolment").alias("curated_enrolment"),
        z("quarantine_rows").alias("quarantine_rows"),
    )


CORE_CHECKS = ("sem_id", "sem_ano", "sem_tipo", "sem_arquivo", "sem_url", "ano_invalido", "ano_diverge_arquivo")


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")) == ""


def core_validity_checks(tables: TableSet) -> DataFrame:
    """Per run, rows missing lineage fields, with a malformed year, or whose year differs
    from the first four-digit run in the file name. Repeated rows count each time."""
    raw = raw_union(tables, ["run_id", "source_record_id", "ano_base", "tipo_microdados", "source_file_name",
                             "source_url"])
    file_year = year_in_text("source_file_name")
    return count_checks(raw, ["run_id"], {
        "sem_id": _blank("source_record_id"),
        "sem_ano": _blank("ano_base"),
        "sem_tipo": _blank("tipo_microdados"),
        "sem_arquivo": _blank("source_file_name"),
        "sem_url": _blank("source_url"),
        "ano_invalido": ~_blank("ano_base") & ~F.col("ano_base").rlike(FOUR_DIGITS),
        "ano_diverge_arquivo": F.coalesce(file_year.isNotNull() & (file_year != F.col("ano_base")), F.lit(False)),
    }, total="linhas")


def business_columns(df: DataFrame) -> list[str]:
    """Columns of a raw domain table that are not lineage."""
    return [c for c in df.columns if c not in spec.LINEAGE_COLUMNS]


def payload_column_profile(tables: TableSet, run_id: str | None = None, n: int = 5,
                           table: str = "enrol_src") -> DataFrame:
    """Profile of every business column of a run's landed rows (when ``run_id`` is None,
    the last successful one that landed rows in the table): populated rows, distinct values and example values.

    example_values repeats each of the n smallest distinct values once per row holding
    it. Only (column, value, rows) triples are aggregated -- at most n per column reach
    the final collect -- and the repeats are expanded afterwards, so no task ever
    gathers a column's rows.
    """
    run_id = latest_run(tables, table) if run_id is None else run_id
    raw = _only_run(tables, run_id, [table])[table]
    cols = business_columns(tables[table])
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.nullif(F.trim(F.col(c)), F.lit("")).alias("value")) for c in cols
    ])).alias("c")).select("c.column_name", "c.value").filter(F.col("value").isNotNull())
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("rows").alias("populated_rows"), F.count(F.lit(1)).alias("distinct_values"))
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    smallest = per_value.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    examples = smallest.groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("value").cast("binary").alias("k"), "value", "rows"))).alias("_v"))
    repeated = F.transform("_v", lambda x: F.array_repeat(x["value"], x["rows"].cast("int")))
    examples = examples.select("column_name", F.flatten(repeated).alias("example_values"))
    # stats and examples hold one row per column of the table: a bound known up front.
    names = tables.spark.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(F.broadcast(stats), "column_name", "left").join(F.broadcast(examples), "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce("populated_rows", F.lit(0)).cast("bigint").alias("populated_rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("example_values", F.array().cast("array<string>")).alias("example_values"),
    )


def landed_by_download(tables: TableSet) -> DataFrame:
    """(download_id, landed_rows) over the four raw tables, repeats counted."""
    return raw_union(tables, ["download_id"]).groupBy("download_id").agg(F.count(F.lit(1)).alias("landed_rows"))


def manifest_reconciliation(tables: TableSet) -> DataFrame:
    """Manifest row counts of successful downloads against landed raw rows, per file.
    Files landed without a manifest row are not listed; a null manifest count never
    matches."""
    man = tables["file_downloads"].filter(F.col("status") == "success").select(
        "download_id", "run_id", "tipo_microdados", "source_file_name", F.col("row_count_raw").alias("manifest_rows"))
    j = man.join(landed_by_download(tables), "download_id", "left")
    landed = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    return j.select(
        "download_id", "run_id", "tipo_microdados", "source_file_name", "manifest_rows",
        landed.alias("landed_rows"),
        F.when(F.col("manifest_rows") == landed, "OK").otherwise("DIVERGENTE").alias("status"),
    )


RUN_CHECK_NAMES = (*CORE_CHECKS, "downloads_divergentes", "total_divergente")


def run_checks(tables: TableSet) -> DataFrame:
    """All validation counts per load run: the core checks, diverging downloads and a
    0/1 flag for a manifest total that differs from the landed total."""
    runs = tables["load_runs"].select("run_id").distinct()
    core = core_validity_checks(tables)
    rec = manifest_reconciliation(tables).groupBy("run_id").agg(
        F.count_if(F.col("status") == "DIVERGENTE").alias("downloads_divergentes"),
        F.coalesce(F.sum("manifest_rows"), F.lit(0)).alias("manifest_total"))
    j = runs.join(core, "run_id", "left").join(rec, "run_id", "left")
    raw_total = F.coalesce(F.col("linhas"), F.lit(0))
    manifest_total = F.coalesce(F.col("manifest_total"), F.lit(0))
    return j.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CORE_CHECKS],
        F.coalesce("downloads_divergentes", F.lit(0)).cast("bigint").alias("downloads_divergentes"),
        F.when(manifest_total != raw_total, 1).otherwise(0).cast("bigint").alias("total_divergente"),
    )


def validate_raw_run(tables: TableSet, run_id: str | None = None) -> DataFrame:
    """Named failures of one run (the last successful one when ``run_id`` is None): one row per
    check with a count above 0. An empty result means the run passed."""
    run_id = latest_run(tables) if run_id is None else run_id
    names = ["load_runs", "file_downloads", *[d.raw_table for d in spec.DOMAINS]]
    return failures(run_checks(_only_run(tables, run_id, names)), RUN_CHECK_NAMES)


class ValidationFailed(RuntimeError):
    """Raised by strict validation when a run has failures."""


def validate_strict(tables: TableSet, run_id: str | None = None) -> list[tuple[str, int]]:
    """Strict mode: raise ``ValidationFailed`` listing the failures, if any. Only the
    handful of failure rows reach the driver."""
    rows = [(r["check_name"], r["count"]) for r in validate_raw_run(tables, run_id).collect()]
    if rows:
        raise ValidationFailed(", ".join(f"{n}={c}" for n, c in rows))
    return rows


def uniqueness_checks(tables: TableSet) -> DataFrame:
    """Key values that occur more than once, per check: raw file rows of each raw table,
    selections, download URLs per run and run ids."""
    parts = [
        duplicate_keys(tables[d.raw_table], ["run_id", "download_id", "source_row_number"],
                       f"raw_file_row_{d.raw_table}")
        for d in spec.DOMAINS
    ]
    parts += [
        duplicate_keys(tables["selections"], ["instance_key", "ano_base", "tipo_microdados"], "selection"),
        duplicate_keys(tables["file_downloads"], ["run_id", "microdados_url"], "download_url"),
        duplicate_keys(tables["load_runs"], ["run_id"], "run"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_checks(tables: TableSet) -> DataFrame:
    """Orphan counts per reference (every check listed, 0 when clean)."""
    parts = [
        orphan_count(raw_union(tables, ["download_id"]), tables["file_downloads"], "download_id", "download_id",
                     "raw_download"),
        orphan_count(tables["file_downloads"], tables["load_runs"], "run_id", "run_id", "download_run"),
        orphan_count(tables["load_runs"], tables["instances"], "instance_key", "instance_key", "run_instance"),
        orphan_count(tables["quarantine"], tables["load_runs"], "run_id", "run_id", "quarantine_run"),
        orphan_count(tables["step_events"], tables["load_runs"], "run_id", "run_id", "step_run"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("orphans").cast("bigint").alias("orphans"))


def staging_loss_breakdown(tables: TableSet) -> DataFrame:
    """Per run and domain: landed rows, distinct rows, rows the selection dropped, rows
    the dedup dropped and staged rows (distinct = not_selected + duplicates + staged)."""
    parts = []
    for d in spec.DOMAINS:
        raw = tables[d.raw_table]
        landed = raw.groupBy("run_id", "tipo_microdados").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("raw_record_id").alias("distinct_rows"))
        sel = selected_rows(tables, d).groupBy("run_id", "tipo_microdados").agg(
            F.count_distinct("raw_record_id").alias("selected"))
        stg = staged_counts(tables, d).withColumn("tipo_microdados", F.lit(d.tipo))
        parts.append(landed.join(sel, ["run_id", "tipo_microdados"], "left").join(stg, ["run_id", "tipo_microdados"], "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    sel = F.coalesce("selected", F.lit(0))
    staged = F.coalesce("staged", F.lit(0))
    return out.select(
        "run_id", "tipo_microdados", "raw_rows", "distinct_rows",
        (F.col("distinct_rows") - sel).cast("bigint").alias("not_selected"),
        (sel - staged).cast("bigint").alias("duplicates"),
        staged.cast("bigint").alias("staged"),
    )


def staging_run_summary(tables: TableSet) -> DataFrame:
    """One staging summary row per run: raw and staged totals, a real quality status
    (failed when validation finds anything) and per-domain counts as JSON."""
    keys = [d.key for d in spec.DOMAINS]
    raw = raw_counts_by_run(tables)
    stg = staged_counts_by_run(tables)
    raw = raw.select("run_id", *[F.col(k).alias(f"r_{k}") for k in keys])
    stg = stg.select("run_id", *[F.col(k).alias(f"s_{k}") for k in keys])
    bad = run_checks(tables).select(
        "run_id", (sum((F.col(c) for c in RUN_CHECK_NAMES[1:]), F.col(RUN_CHECK_NAMES[0])) > 0).alias("_bad"))
    j = tables["load_runs"].select("run_id").join(raw, "run_id", "left").join(stg, "run_id", "left").join(bad, "run_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    doc = F.struct(*[
        F.struct(z(f"r_{d.key}").alias("raw"), z(f"s_{d.key}").alias("staged")).alias(d.tipo) for d in spec.DOMAINS
    ])
    return j.select(
        "run_id",
        sum((z(f"r_{k}") for k in keys[1:]), z(f"r_{keys[0]}")).alias("raw_record_count"),
        sum((z(f"s_{k}") for k in keys[1:]), z(f"s_{keys[0]}")).alias("deduplicated_record_count"),
        F.when(F.coalesce("_bad", F.lit(False)), "failed").otherwise("passed").alias("quality_status"),
        F.to_json(doc).alias("checks_json"),
    )


def quarantine_summary(tables: TableSet) -> DataFrame:
    """Quarantined rows per run and error type, distinct files and first/last time."""
    return tables["quarantine"].groupBy("run_id", "error_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("download_id").alias("files"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def raw_rows_by_file(tables: TableSet) -> DataFrame:
    """Landed rows per run, domain and source file, distinct row numbers and the first
    and last landing time."""
    raw = raw_union(tables, ["run_id", "tipo_microdados", "source_file_name", "source_row_number", "ingested_at"])
    return raw.groupBy("run_id", "tipo_microdados", "source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_row_number").alias("distinct_row_numbers"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def business_duplicate_rows(tables: TableSet, table: str = "enrol_src") -> DataFrame:
    """Business rows repeated at different row numbers of one file: the first row
    number, the sorted distinct row numbers and their count.

    Two passes keep the shuffle narrow. First only (file, 64-bit hash of the content,
    row number) is shuffled to find files with a content hash at two or more row
    numbers; equal contents always hash equally, so no duplicate is missed. Then only
    the rows of those candidate groups are grouped by their exact content (nulls equal),
    which drops hash collisions. Copies of one raw row share a row number and count
    once."""
    raw = tables[table]
    content = business_columns(raw)
    h = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in content], *[F.col(c).isNull() for c in content])
    hashed = raw.select("download_id", "source_row_number", *content, h.alias("_h"))
    candidates = (
        hashed.select("download_id", "_h", "source_row_number").distinct()
        .groupBy("download_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2).select("download_id", "_h")
    )
    rows = hashed.join(sized_broadcast(candidates), ["download_id", "_h"], "left_semi")
    g = rows.groupBy("download_id", *content).agg(F.array_sort(F.collect_set("source_row_number")).alias("row_numbers"))
    return g.filter(F.size("row_numbers") >= 2).select(
        "download_id", F.element_at("row_numbers", 1).alias("first_row_number"), "row_numbers",
        F.size("row_numbers").cast("bigint").alias("copies"))


def approx_distinct_enrolment_codes(tables: TableSet, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct enrolment codes per institution and base year (HyperLogLog++,
    relative standard deviation ``rsd``), with exact row counts."""
    return tables["enrol_src"].groupBy("instituicao", "ano_base").agg(
        F.approx_count_distinct("codigo_da_matricula", rsd).alias("distinct_codigos"),
        F.count(F.lit(1)).alias("rows"),
    )


def ingestion_raw_report(tables: TableSet) -> DataFrame:
    """Per load run: rows landed in the four raw tables, distinct row payloads
    (record_hash) among them, fetched files and successfully fetched files."""
    raw = raw_union(tables, ["run_id", "record_hash"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("record_hash").alias("distinct_payloads"))
    dl = tables["file_downloads"].groupBy("run_id").agg(
        F.count(F.lit(1)).alias("downloads"), F.count_if(F.col("status") == "success").alias("successful_downloads"))
    runs = tables["load_runs"].select("run_id", "instance_key", "status")
    j = runs.join(raw, "run_id", "left").join(dl, "run_id", "left")
    return j.select("run_id", "instance_key", "status",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("loaded_rows", "distinct_payloads", "downloads", "successful_downloads")])


def run_summary_updates(tables: TableSet) -> DataFrame:
    """(run_id, summary): per run, a JSON object with the layer counts under ``checks``
    and the validation outcome under ``quality`` (status and the failing checks with
    their counts)."""
    layer = run_quality_checks(tables)
    checks = run_checks(tables)
    names = list(RUN_CHECK_NAMES)
    counts = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n) for n in names]))
    failing = F.map_filter(counts, lambda _k, v: v > 0)
    val = checks.select("run_id", failing.alias("failures"))
    j = layer.join(val, "run_id", "left")
    layer_cols = [c for c in layer.columns if c != "run_id"]
    doc = F.struct(
        F.struct(*[F.col(c) for c in layer_cols]).alias("checks"),
        F.struct(
            F.when(F.size(F.coalesce("failures", F.create_map())) > 0, "failed").otherwise("passed").alias("status"),
            F.col("failures"),
        ).alias("quality"),
    )
    return j.select("run_id", F.to_json(doc).alias("summary"))


def store_run_summary(tables: TableSet, runs_path: str, partition_by: list[str]) -> None:
    """Merge each run's checks and validation outcome into ``run_summary_json`` of the
    run table at ``runs_path`` (top-level keys replaced, others kept)."""
    from medalla.functions.text import json_merge
    from medalla.operators.sinks import upsert_by_key

    spark = tables.spark
    stored = spark.read.parquet(runs_path)
    updated = stored.join(run_summary_updates(tables), "run_id").withColumn(
        "run_summary_json", json_merge(F.col("run_summary_json"), F.col("summary"))).drop("summary")
    upsert_by_key(spark, updated.select(*stored.columns), runs_path, ["run_id"], partition_by)


def store_staging_summary(tables: TableSet, path: str) -> None:
    """Upsert each run's staging summary row (keyed and partitioned by run_id)."""
    from medalla.operators.sinks import upsert_by_key

    upsert_by_key(tables.spark, staging_run_summary(tables).withColumn("updated_at", F.current_timestamp()),
                  path, ["run_id"], ["run_id"])
