"""End-to-end sync of one instance run.

Steps, each a Spark job writing under ``out_dir``:

1. register the run (status ``running``) in the run table, keyed by run_id;
2. resolve the catalogue: the instance's active selections matched against the
   catalogue, written as the run's selection;
3. land the run's fetched files: parse their lines, route each file to its domain's raw
   table (unknown domains to quarantine), insert-ignore rows on (run, file, row number),
   quarantine extra cells, log headers;
4. stage the landed rows of the run (its rows replaced, partitioned by run_id) and
   upsert its staging summary row;
5. publish the run's rows of every curated relation (incremental publish);
6. check the run's layer counts and validation, merged into the run's JSON summary;
7. finalize: the run's status and finish time, upserted into the run table.

The step report (one row per step with status and row count) is returned. A failing
step marks the run failed and stops the sync; the report still comes back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.text import json_merge
from medalla.operators.sinks import path_exists, replace_partitions, upsert_by_key
from medalla.plans import publish, quality
from medalla.plans.catalog import catalog_entries, select_entries
from medalla.plans.ingest import land_files
from medalla.sources.tables import TableSet

def pick_run(tables: TableSet) -> str | None:
    """The run owning the most recently started download whose lines are present."""
    lines = tables["source_lines"].select("download_id").distinct()
    d = tables["file_downloads"].join(lines, "download_id", "left_semi")
    row = d.orderBy(F.col("started_at").desc_nulls_last(), F.col("download_id").desc()).select("run_id").first()
    return row[0] if row else None


def sync_instance_run(tables: TableSet, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the sync for ``run_id`` (by default the run of the latest fetched file)."""
    spark = tables.spark
    run_id = run_id or pick_run(tables)
    report: list[tuple[str, str, int, str | None]] = []

    def done(step: str, rows: int) -> None:
        report.append((step, "success", int(rows), None))

    runs_path = f"{out_dir}/runs"
    run = tables["load_runs"].filter(F.col("run_id") == run_id).dropDuplicates(["run_id"])
    try:
        upsert_by_key(spark, run.withColumn("status", F.lit("running")), runs_path, ["run_id"], ["instance_key"])
        done("register_run", run.count())
        instance = run.select("instance_key")

        requests = tables["selections"].filter(F.col("is_active")).join(instance, "instance_key", "left_semi").select(
            "instance_key", "ano_base", "tipo_microdados", F.col("configured_microdados_url").alias("microdados_url"))
        selection = select_entries(catalog_entries(tables), requests).withColumn("run_id", F.lit(run_id))
        replace_partitions(selection, f"{out_dir}/run_selection", ["run_id"])
        done("resolve_catalog", spark.read.parquet(f"{out_dir}/run_selection").filter(
            F.col("run_id") == run_id).count())

        downloads = tables["file_downloads"].filter(F.col("run_id") == run_id)
        lines = tables["source_lines"].join(downloads.select("download_id"), "download_id", "left_semi")
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        landed = land_files(tables, lines, downloads, out_dir, ingested_at=stamp)
        landed_rows = landed.agg(F.coalesce(F.sum("landed_rows"), F.lit(0))).first()[0]
        landed_tables = tables
        for d in spec.DOMAINS:
            path = f"{out_dir}/raw/{d.raw_table}"
            if path_exists(spark, path):
                landed_tables = landed_tables.with_table(d.raw_table, spark.read.parquet(path).select(
                    *tables[d.raw_table].columns))
        done("extract_raw", landed_rows)

        published = f"{out_dir}/published"
        staged_tables = publish.stage_runs(landed_tables, published, [run_id])
        staged_rows = sum(staged_tables[f"stg_{d.key}"].count() for d in spec.DOMAINS)
        done("materialize_staging", staged_rows)

        quality.store_staging_summary(staged_tables.with_table("load_runs", run), f"{out_dir}/staging_summary")

        counts = publish.publish_runs(landed_tables, published, [run_id], staged=True)
        done("build_curated_views", counts.count())

        run_tables = landed_tables.with_table("load_runs", run)
        checks = quality.run_quality_checks(run_tables).filter(F.col("run_id") == run_id)
        replace_partitions(checks, f"{out_dir}/run_checks", ["run_id"])
        quality.store_run_summary(run_tables, runs_path, ["instance_key"])
        done("run_quality_checks", spark.read.parquet(f"{out_dir}/run_checks").filter(F.col("run_id") == run_id).count())
        final_status = "success"
    except Exception as exc:
        report.append(("failed_step", "failed", 0, f"{type(exc).__name__}: {str(exc)[:500]}"))
        final_status = "failed"
    stored = spark.read.parquet(runs_path).filter(F.col("run_id") == run_id) if path_exists(spark, runs_path) else run
    outcome = F.to_json(F.struct(F.struct(F.lit(final_status).alias("status")).alias("finalize")))
    finished = stored.withColumns({
        "status": F.lit(final_status),
        "finished_at": F.current_timestamp(),
        "run_summary_json": json_merge(F.col("run_summary_json"), outcome),
    })
    upsert_by_key(spark, finished, runs_path, ["run_id"], ["instance_key"])
    done("finalize_run", 1)
    rows = [(run_id, i + 1, step, status, n, err) for i, (step, status, n, err) in enumerate(report)]
    return spark.createDataFrame(
        rows, "run_id string, step_order int, step string, status string, rows bigint, error_message string")
