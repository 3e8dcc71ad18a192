"""Landing of files that were handed in as bytes and are not downloads yet.

Every file is parsed once into the checkpoint folder. From there its rows go to the raw table of its domain, rejected
ones to quarantine, its header to the header log and its outcome to the download table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.text import file_name_from_url, normalize_name, record_hash, strip_ws
from medalla.operators.sinks import insert_ignore, path_exists, read_written, replace_groups, scratch_path, upsert_by_key
from medalla.sources.csv_lines import cells_wide
from medalla.sources.stored_csv import read_records
from medalla.sources.tables import TableSet

RAW_KEY = ["run_id", "download_id", "source_row_number"]


def parsed_records(tables: TableSet) -> DataFrame:
    """Records of all stored files (see ``read_records``)."""
    packed = F.col("microdados_url").endswith(".gz").alias("packed")
    return read_records(tables["stored_files"].select("file_id", "content", packed))


def _target() -> Column:
    target = F.lit("quarantine")
    for domain in spec.DOMAINS:
        target = F.when(F.col("tipo_microdados") == domain.tipo, domain.raw_table).otherwise(target)
    return target


def routed_rows(tables: TableSet, records: DataFrame | None = None) -> DataFrame:
    """Every data row of the stored files: its cells, those beyond the header, the raw table it belongs to and why it is
    quarantined, if it is. Rows with extra cells are landed as well."""
    records = parsed_records(tables) if records is None else records
    targets = tables["stored_files"].select("file_id", _target().alias("target"))
    error = F.when(F.col("target") == "quarantine", "unsupported_domain").when(F.size("extra_cells") > 0, "csv_extra_columns")
    rows = records.where("source_row_number > 0").join(targets, "file_id")
    return rows.select("file_id", "source_row_number", "target", error.alias("error_type"), "cells", "extra_cells")


def header_log(records: DataFrame) -> DataFrame:
    """Position, label and normalized column name of every header cell."""
    cells = records.where("source_row_number = 0").select("file_id", F.posexplode("cells").alias("at", "cell"))
    label = strip_ws("cell")
    aliases = {k: v for d in spec.DOMAINS for k, v in d.header_aliases.items()}
    known = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return cells.select("file_id", (F.col("at") + 1).alias("column_position"), label.alias("column_name"),
                        F.coalesce(F.element_at(known, label), normalize_name(label)).alias("normalized_column_name"))


def _first_ids(files: DataFrame, counts: DataFrame, last: int) -> DataFrame:
    """For each file the id before its first row, so that rows of later files have larger ids."""
    before = Window.orderBy("stored_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    sized = files.select("file_id", "stored_at").join(counts, "file_id")
    return sized.select("file_id", (F.coalesce(F.sum("rows").over(before), F.lit(0)) + last).alias("_before"))


def land_stored_files(tables: TableSet, out_dir: str, run_id: str) -> DataFrame:
    """Land all stored files as downloads of ``run_id`` under ``out_dir``.

    Writes ``raw/<table>`` (first arrival of a file row wins), ``quarantine`` (with the whole rejected record),
    ``download_columns`` and ``downloads`` (status, row count and SHA-256). A damaged file fails and stops nothing; an
    empty one, or one with only a header, succeeds with 0 rows. Landing the same files again adds nothing. Returns
    (download_id, status, row_count_raw, error_message).
    """
    spark, files = tables.spark, tables["stored_files"]
    path = scratch_path(spark, "records")
    parsed = parsed_records(tables)
    parsed.write.parquet(path)
    records = read_written(spark, path, parsed)
    log = header_log(records)
    names = F.transform(F.array_sort(F.collect_list(F.struct("column_position", "normalized_column_name"))), lambda x: x["normalized_column_name"])
    layouts = log.groupBy("file_id").agg(names.alias("names"))
    counts = records.groupBy("file_id").agg(F.count_if(F.col("source_row_number") > 0).alias("rows"), F.max("error").alias("error"))
    lineage = files.select(
        "file_id", F.lit(run_id).alias("run_id"), "instance_key", F.col("file_id").alias("download_id"), "ano_base", "tipo_microdados", "stored_at",
        file_name_from_url("microdados_url", "microdados_url").alias("source_file_name"), F.sha2("content", 256).alias("source_file_sha256"),
        F.col("microdados_url").alias("source_url"), F.octet_length("content").cast("long").alias("size_bytes"))
    routed = routed_rows(tables, records)

    for domain in spec.DOMAINS:
        columns = [c for c in tables[domain.raw_table].columns if c not in spec.LINEAGE_COLUMNS]
        target = f"{out_dir}/raw/{domain.raw_table}"
        last = spark.read.parquet(target).agg(F.max("raw_record_id")).first()[0] if path_exists(spark, target) else 0
        own = routed.where(F.col("target") == domain.raw_table)
        rows = cells_wide(own.join(layouts, "file_id").join(lineage, "file_id").join(_first_ids(files, counts, last or 0), "file_id"), columns)
        file_row = F.concat_ws("|", "ano_base", "tipo_microdados", "source_file_name", "source_row_number")
        landed = rows.withColumns({
            "raw_record_id": F.col("_before") + F.col("source_row_number"),
            "record_hash": record_hash([*columns, "source_row_number", "source_file_name", "source_url"]),
            "source_record_id": file_row, "ingested_at": F.current_timestamp()})
        insert_ignore(spark, landed.select(*spec.LINEAGE_COLUMNS, *columns), target, RAW_KEY, [F.col("raw_record_id")], ["run_id"])

    groups = lineage.select("run_id", "download_id")
    rejected = routed.where("error_type is not null").join(lineage.select("file_id", "run_id", "download_id", "instance_key"), "file_id")
    payload = F.to_json(F.struct("cells", "extra_cells"), {"ignoreNullFields": "false"})
    replace_groups(spark, rejected.select("run_id", "instance_key", "download_id", "source_row_number", "error_type", payload.alias("details_json")),
                   f"{out_dir}/quarantine", groups, ["run_id"])
    replace_groups(spark, log.join(lineage.select("file_id", "run_id", "download_id"), "file_id").drop("file_id"), f"{out_dir}/download_columns", groups, ["run_id"])
    status = F.when(F.col("error").isNotNull() | (_target() == "quarantine"), "failed").otherwise("success")
    message = F.coalesce("error", F.when(_target() == "quarantine", "unsupported domain"))
    outcome = lineage.join(counts, "file_id").select(
        "download_id", "run_id", "instance_key", "ano_base", "tipo_microdados", F.col("source_url").alias("microdados_url"), "source_file_name",
        "source_file_sha256", "size_bytes", F.col("rows").alias("row_count_raw"), status.alias("status"), message.alias("error_message"))
    upsert_by_key(spark, outcome, f"{out_dir}/downloads", ["download_id"], ["run_id"])
    return outcome.select("download_id", "status", "row_count_raw", "error_message")
