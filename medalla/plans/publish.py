"""Publish the curated layer: write staging and every curated relation, in an order
where each relation reads tables already written, and report each relation's rows.

Staging is written once (partitioned by run_id) and every relation is computed from
the written staging, so the raw tables are read and deduplicated once per build, and
each written table cuts the lineage of the next. The fast enrolment table is written
before the long KPI table that reads it. Any failing write raises and fails the build.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from medalla import spec
from medalla.operators.sinks import materialize, read_written, replace_run_rows
from medalla.operators.versions import current_version, make_current, new_version
from medalla.plans import curated
from medalla.plans.staging import build_staging
from medalla.sources.tables import TableSet

# Relations in build order, with the partition columns of the ones stored partitioned.
RELATIONS: list[tuple[str, Callable[[TableSet], DataFrame], list[str] | None]] = [
    ("ingestion_admin", curated.ingestion_admin, None),
    ("data_quality_by_run", curated.data_quality_by_run, None),
    ("enrolment_profile", curated.enrolment_profile, None),
    ("enrolment_offer", curated.enrolment_offer, None),
    ("efficiency_status", curated.efficiency_status, None),
    ("staff_headcount", curated.staff_headcount, None),
    ("finance_execution", curated.finance_execution, None),
    ("enrolment_dashboard_table", curated.enrolment_dashboard_table, ["ano"]),
    ("kpi_summary_long", curated.kpi_summary_long, None),
    ("efficiency_dashboard_table", curated.efficiency_dashboard_table, None),
    ("staff_dashboard_table", curated.staff_dashboard_table, None),
    ("finance_dashboard_table", curated.finance_dashboard_table, None),
    ("ingestion_dashboard", curated.ingestion_dashboard, None),
]
# Relations that later relations read back once written.
REUSED = {"ingestion_admin", "efficiency_status", "staff_headcount", "finance_execution", "enrolment_dashboard_table",
          "efficiency_dashboard_table", "staff_dashboard_table", "finance_dashboard_table", "ingestion_dashboard"}
# Columns each written relation is sorted by inside its files, for row-group skipping.
SORT_WITHIN = {"enrolment_dashboard_table": ["instituicao"], "kpi_summary_long": ["dominio", "instituicao"]}


def write_staging(tables: TableSet, out_dir: str) -> TableSet:
    """Write the four staging tables (partitioned by run_id, stamped with processed_at)
    and return a table set whose staging reads them."""
    spark = tables.spark
    bound = tables
    for d in spec.DOMAINS:
        path = f"{out_dir}/staging/{d.key}"
        df = build_staging(tables, d).withColumn("processed_at", F.current_timestamp())
        materialize(df, path, ["run_id"])
        bound = bound.with_table(f"stg_{d.key}", read_written(spark, path, df))
    return bound


def publish_curated_layer(tables: TableSet, out_dir: str) -> DataFrame:
    """Write staging and all curated relations under ``out_dir``; return (relation_name,
    row_count) counted from the written tables."""
    spark = tables.spark
    bound = write_staging(tables, out_dir)
    counts = []
    for name, build, partition_by in RELATIONS:
        path = f"{out_dir}/curated/{name}"
        df = build(bound)
        materialize(df, path, partition_by, SORT_WITHIN.get(name))
        written = read_written(spark, path, df)
        if name in REUSED:
            bound = bound.with_table(name, written)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bind_published(tables: TableSet, out_dir: str) -> TableSet:
    """A table set whose staging and curated relations read the tables a previous
    publish wrote under ``out_dir``: reports then scan the small written tables, with
    partition and column pruning, instead of recomputing them from raw rows. A written
    table with no rows (no data files) is read with the schema its builder gives."""
    spark = tables.spark

    def read(path: str, like) -> DataFrame:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            return read_written(spark, path, like())

    bound = tables
    for d in spec.DOMAINS:
        df = read(f"{out_dir}/staging/{d.key}",
                  lambda d=d: build_staging(tables, d).withColumn("processed_at", F.current_timestamp()))
        bound = bound.with_table(f"stg_{d.key}", df)
    for name, build, _parts in RELATIONS:
        bound = bound.with_table(name, read(f"{out_dir}/curated/{name}", lambda b=build: b(tables)))
    return bound


def refresh_published(tables: TableSet, root: str) -> DataFrame:
    """Publish the whole layer as a new version under ``root``, and return (relation_name, row_count).

    Readers that bind it with ``bind_current`` see all relations of one publish: the old ones
    until every new one is written, also when the publish fails midway."""
    version = new_version(root)
    counts = publish_curated_layer(tables, version)
    make_current(tables.spark, root, version)
    return counts


def bind_current(tables: TableSet, root: str) -> TableSet:
    """``bind_published`` of the version that ``refresh_published`` completed last."""
    version = current_version(tables.spark, root)
    if version is None:
        raise ValueError(f"nothing is published under {root} yet")
    return bind_published(tables, version)


# Groups of the published relations, for the relation catalogue.
RELATION_GROUPS = {
    "ingestion_admin": "operational", "ingestion_dashboard": "operational", "data_quality_by_run": "quality",
    "enrolment_profile": "enrolment", "enrolment_offer": "enrolment", "enrolment_dashboard_table": "enrolment",
    "efficiency_status": "efficiency", "efficiency_dashboard_table": "efficiency", "staff_headcount": "staff",
    "staff_dashboard_table": "staff", "finance_execution": "finance", "finance_dashboard_table": "finance",
    "kpi_summary_long": "summary",
}


def relation_catalog(tables: TableSet, counts: DataFrame) -> DataFrame:
    """The published relations with their group, a one-line description (from each
    builder's documentation) and the row counts of a publish run."""
    rows = [(name, RELATION_GROUPS.get(name, "curated"), (build.__doc__ or "").strip().split("\n")[0])
            for name, build, _parts in RELATIONS]
    meta = tables.spark.createDataFrame(rows, "relation_name string, grupo string, description string")
    return F.broadcast(meta).join(counts, "relation_name", "left")


def _restrict_to_runs(tables: TableSet, run_ids: list[str]) -> TableSet:
    """The table set with raw and run tables cut to the given runs."""
    runs = F.col("run_id").isin(run_ids)
    out = tables
    for name in [d.raw_table for d in spec.DOMAINS] + ["load_runs", "step_events", "quarantine"]:
        out = out.with_table(name, tables[name].filter(runs))
    return out


def stage_runs(tables: TableSet, out_dir: str, run_ids: list[str], write: bool = True) -> TableSet:
    """Replace the staging rows of ``run_ids`` under ``out_dir`` (unless ``write`` is
    false) and return the runs' table set whose staging reads the written rows."""
    spark = tables.spark
    part = _restrict_to_runs(tables, run_ids)
    bound = part
    for d in spec.DOMAINS:
        path = f"{out_dir}/staging/{d.key}"
        df = build_staging(part, d).withColumn("processed_at", F.current_timestamp())
        if write:
            replace_run_rows(spark, df, path, run_ids, ["run_id"])
        bound = bound.with_table(f"stg_{d.key}", read_written(spark, path, df).filter(F.col("run_id").isin(run_ids)))
    return bound


def publish_runs(tables: TableSet, out_dir: str, run_ids: list[str], staged: bool = False) -> DataFrame:
    """Incremental publish: replace only the rows of ``run_ids`` in the staging tables
    and in every curated relation under ``out_dir`` (as written by
    ``publish_curated_layer``). A download belongs to one run, so a run's staging rows
    depend only on its own raw rows, and every curated relation is keyed by run: the
    result equals a full publish while reading and writing only the runs' data (plus the
    small aggregate relations, which are rewritten whole). With ``staged`` the runs'
    staging rows are taken as already written under ``out_dir`` (see ``stage_runs``).
    Returns row counts of the runs' rows per relation."""
    spark = tables.spark
    bound = stage_runs(tables, out_dir, run_ids, write=not staged)
    counts = []
    for name, build, partition_by in RELATIONS:
        path = f"{out_dir}/curated/{name}"
        df = build(bound)
        replace_run_rows(spark, df, path, run_ids, partition_by)
        written = read_written(spark, path, df).filter(F.col("run_id").isin(run_ids))
        if name in REUSED:
            bound = bound.with_table(name, written)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
