"""Landing jobs: parse fetched files into raw cells, log headers, quarantine extra
cells, route files to domain tables, land raw rows idempotently and probe encodings.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from medalla import spec
from medalla.functions.text import record_hash
from medalla.sources import csv_lines
from medalla.sources.tables import TableSet

LONG_COLUMNS = ["download_id", "source_row_number", "column_position", "column_name", "value", "run_id",
                "ano_base", "tipo_microdados"]


def _file_lineage(tables: TableSet) -> DataFrame:
    return tables["file_downloads"].select("download_id", "run_id", "ano_base", "tipo_microdados").dropDuplicates(
        ["download_id"])


LINEAGE = ["run_id", "ano_base", "tipo_microdados"]


def parse_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Long raw cells of a set of files held as lines, with each file's run, year and
    domain taken from ``files`` (one row per download_id)."""
    return csv_lines.cells_long(csv_lines.parsed_lines(lines, files=files), keep=LINEAGE)


def ingest_source_files(tables: TableSet) -> DataFrame:
    """Raw text cells of every fetched file in ``source_lines``: one row per data line
    and header position, with the file's run, year and domain."""
    return parse_lines(tables["source_lines"], _file_lineage(tables)).select(*LONG_COLUMNS)


def capture_file_headers(tables: TableSet) -> DataFrame:
    """Header log per fetched file: position, label, normalized name and delimiter."""
    return csv_lines.header_log(tables["source_lines"])


def quarantine_extra_cells(tables: TableSet) -> DataFrame:
    """Data lines carrying more cells than their header, with the extra values."""
    return csv_lines.extra_cells(csv_lines.parsed_lines(tables["source_lines"]))


def land_raw_rows_insert_ignore(tables: TableSet, table: str = "enrol_src") -> DataFrame:
    """Insert-ignore landing of raw rows on (run_id, download_id, source_row_number):
    the first delivery (smallest raw_record_id) of a key is kept, later ones skipped.

    Computed as one aggregate with a map-side partial step: min_by picks the kept row's
    hash and landing time, so a key delivered many times costs one row per task."""
    raw = tables[table]
    first = F.struct("raw_record_id", "record_hash", "ingested_at")
    g = raw.groupBy("run_id", "download_id", "source_row_number").agg(
        F.min_by(first, F.col("raw_record_id")).alias("_k"), F.count(F.lit(1)).alias("deliveries"))
    return g.select(
        "run_id", "download_id", "source_row_number", F.col("_k.raw_record_id").alias("kept_raw_record_id"),
        F.col("_k.record_hash").alias("record_hash"), F.col("_k.ingested_at").alias("ingested_at"),
        "deliveries", (F.col("deliveries") - 1).alias("skipped"),
    )


def land_domain_rows(lines: DataFrame, downloads: DataFrame, domain: spec.Domain, columns: list[str],
                     ingested_at=None) -> DataFrame:
    """Wide raw rows of one domain from fetched lines: lineage plus one text column per
    raw business column (first header whose normalized name matches; finance headers
    through their aliases). raw_record_id is (download_id << 32) + row number, so later
    downloads land with larger ids; a download id of 2^31 or more, for which there is no such
    number, is an error."""
    files = downloads.filter(F.col("tipo_microdados") == domain.tipo).select(
        "download_id", "run_id", "instance_key", "ano_base", "tipo_microdados", "source_file_name",
        "source_file_sha256", F.col("microdados_url").alias("source_url")).dropDuplicates(["download_id"])
    parsed = csv_lines.parsed_lines(lines.join(files.select("download_id"), "download_id", "left_semi"),
                                    aliases=domain.header_aliases, files=files)
    wide = csv_lines.cells_wide(parsed, columns)
    ids = [c for c in ("codigo_da_matricula", "codigo_do_ciclo_matricula", "matricula", "cod_acao") if c in columns]
    fallback = F.concat_ws("|", "ano_base", "tipo_microdados", "source_file_name", F.col("source_row_number").cast("string"))
    number = F.when(F.col("download_id") < 1 << 31, F.shiftleft(F.col("download_id"), 32) + F.col("source_row_number")).otherwise(
        F.raise_error(F.concat(F.lit("download id too large: "), F.col("download_id").cast("string"))).cast("long"))
    landed = wide.withColumns({
        "raw_record_id": number,
        "record_hash": record_hash(columns + ["source_row_number", "source_file_name", "source_url"]),
        "source_record_id": F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in ids], fallback) if ids else fallback,
        "ingested_at": ingested_at if ingested_at is not None else F.current_timestamp(),
    })
    return landed.select(*spec.LINEAGE_COLUMNS, *columns)


ENCODINGS = ("utf-8-sig", "utf-8", "cp1252", "latin-1")
PROBE_BYTES = 65536


def _choose_encoding(sample: bytes | None) -> str:
    if sample is None:
        return "utf-8"
    if sample.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    # A sample cut at a byte limit may split the last UTF-8 character; an incremental
    # decoder without the final flag accepts such an incomplete tail.
    try:
        codecs.getincrementaldecoder("utf-8")().decode(sample, final=False)
        return "utf-8"
    except UnicodeDecodeError:
        pass
    try:
        sample.decode("cp1252")
        return "cp1252"
    except UnicodeDecodeError:
        return "latin-1"


@F.pandas_udf(StringType())
def choose_encoding(samples: pd.Series) -> pd.Series:
    """Encoding of a file from its first bytes: utf-8-sig (BOM), utf-8, cp1252, else
    latin-1. Runs on one short sample per file."""
    return samples.map(_choose_encoding)


def file_prefixes(lines: DataFrame, limit: int = PROBE_BYTES) -> DataFrame:
    """(download_id, sample): the first ``limit`` bytes of each file rebuilt from its
    lines (UTF-8, '\\n' separated). Only lines that can fall inside the limit are read:
    a line takes at least one byte, so line numbers above ``limit`` never do, and the
    window that finds each line's byte offset sees at most ``limit`` rows per file."""
    head = lines.filter(F.col("line_number") <= limit).select(
        "download_id", "line_number", F.substring("line_text", 1, limit).alias("_t"))
    size = F.octet_length(F.encode(F.col("_t"), "UTF-8")) + F.lit(1)
    w = Window.partitionBy("download_id").orderBy("line_number").rowsBetween(Window.unboundedPreceding, -1)
    head = head.withColumn("_start", F.coalesce(F.sum(size).over(w), F.lit(0)))
    inside = head.filter(F.col("_start") < limit)
    g = inside.groupBy("download_id").agg(F.array_sort(F.collect_list(F.struct("line_number", "_t"))).alias("_parts"))
    text = F.concat(F.array_join(F.transform("_parts", lambda x: x["_t"]), "\n"), F.lit("\n"))
    return g.select("download_id", F.substring(F.encode(text, "UTF-8"), 1, limit).alias("sample"))


def detect_file_encoding(tables: TableSet) -> DataFrame:
    """Encoding chosen for each fetched file from its first 64 KiB, with the sample size."""
    p = file_prefixes(tables["source_lines"])
    return p.select("download_id", choose_encoding(F.col("sample")).alias("encoding"),
                    F.octet_length("sample").alias("sample_bytes"))


RAW_KEY = ["run_id", "download_id", "source_row_number"]


def land_files(tables: TableSet, lines: DataFrame, downloads: DataFrame, out_dir: str,
               ingested_at=None) -> DataFrame:
    """Land fetched files held as lines into the raw tables under ``out_dir``.

    Each file goes to its domain's raw table (insert-ignore on run, file and row
    number, partitioned by run_id); the data lines of files of unknown domains and those
    with extra cells go to the quarantine table (one row without a line for a rejected
    file that has none); the header of every file goes to the header log; and the download
    table records each file as landed with its landed row count, 0 for a file that holds
    only a header. Returns the per-download landed counts. Rerunning with the same input
    changes nothing, and files of a run may land in any number of calls."""
    from medalla.operators.sinks import insert_ignore, path_exists, replace_groups, upsert_by_key

    spark = tables.spark
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    run_ids = downloads.select("run_id").distinct()
    counts = []
    for d in spec.DOMAINS:
        columns = [c for c in tables[d.raw_table].columns if c not in spec.LINEAGE_COLUMNS]
        rows = land_domain_rows(lines, downloads, d, columns, ingested_at=stamp)
        path = f"{out_dir}/raw/{d.raw_table}"
        insert_ignore(spark, rows, path, RAW_KEY, [F.col("raw_record_id")], ["run_id"])
        if path_exists(spark, path):
            per_file = spark.read.parquet(path).groupBy("run_id", "download_id").agg(
                F.count(F.lit(1)).alias("landed_rows"))
            counts.append(per_file.join(run_ids, "run_id", "left_semi").join(
                downloads.select("download_id"), "download_id", "left_semi").select("download_id", "landed_rows"))
    known = spark.createDataFrame([(k,) for k in spec.DOMAIN_REGISTRY], "tipo_microdados string")
    unknown = downloads.join(F.broadcast(known), "tipo_microdados", "left_anti")
    lineage = downloads.select("download_id", "run_id").dropDuplicates(["download_id"])
    extras = csv_lines.extra_cells(csv_lines.parsed_lines(lines)).join(lineage, "download_id")
    data = csv_lines.numbered_data_lines(lines).select("download_id", "source_row_number", "line_text")
    rejected = unknown.select("run_id", "download_id").join(data, "download_id", "left").select(
        "run_id", "download_id", "source_row_number",
        F.lit("unsupported_domain").alias("error_type"), F.lit(None).cast("array<string>").alias("extra_values"),
        F.col("line_text").alias("raw_line_text"))
    files = lineage.select("run_id", "download_id")
    replace_groups(spark, extras.select(*rejected.columns).unionByName(rejected), f"{out_dir}/quarantine", files, ["run_id"])
    replace_groups(spark, csv_lines.header_log(lines).join(lineage, "download_id"), f"{out_dir}/download_columns",
                   files, ["run_id"])
    landed = counts[0] if counts else spark.createDataFrame([], "download_id bigint, landed_rows bigint")
    for c in counts[1:]:
        landed = landed.unionByName(c)
    landed = landed.groupBy("download_id").agg(F.sum("landed_rows").alias("landed_rows"))
    # A file that arrived without data rows is done as well.
    arrived = lines.select("download_id").distinct().join(
        F.broadcast(known).join(downloads, "tipo_microdados").select("download_id").distinct(), "download_id", "left_semi")
    landed = arrived.join(landed, "download_id", "left").select(
        "download_id", F.coalesce("landed_rows", F.lit(0).cast("long")).alias("landed_rows"))
    status = downloads.join(landed, "download_id", "left").withColumns({
        "status": F.when(F.col("landed_rows").isNotNull(), "success").when(
            F.col("tipo_microdados").isin(*spec.DOMAIN_REGISTRY), F.col("status")).otherwise("failed"),
        "row_count_raw": F.coalesce(F.col("landed_rows"), F.col("row_count_raw")),
        "finished_at": F.coalesce(F.col("finished_at"), F.current_timestamp()),
    }).drop("landed_rows")
    upsert_by_key(spark, status, f"{out_dir}/downloads", ["download_id"], ["run_id"])
    return landed


def land_stored_files(tables: TableSet, file_paths: DataFrame, out_dir: str, encoding: str | None = None) -> DataFrame:
    """Land fetched files from storage: ``file_paths`` maps file_path to download_id
    (rows of file_downloads give each file's run, year and domain). Files are read as
    numbered lines, decoded with their probed (or the given) encoding and landed with
    ``land_files``. Returns the per-download landed counts."""
    from medalla.sources import files

    paths = [r[0] for r in file_paths.select("file_path").distinct().collect()]
    lines = files.lines_for_downloads(files.read_lines(tables.spark, paths, encoding), file_paths)
    downloads = tables["file_downloads"].join(file_paths.select("download_id"), "download_id", "left_semi")
    return land_files(tables, lines, downloads, out_dir)
