"""Keep a published layer current as runs land.

The raw tables are append-only folders partitioned by run_id. A file stream over them
(only the run_id column is needed) sees each newly landed file once; every micro-batch
publishes just the runs it brought with ``publish_runs`` -- their staging rows and
their rows of every curated relation are replaced -- so the layer matches a full
publish without rebuilding it. The checkpoint records which files were handled, so a
restart continues where it stopped, and a replayed batch republishes the same runs to
the same result. Runs that never land a row (failed before extraction) do not trigger
it; publish those with ``publish_runs`` when they finish.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from medalla.plans.publish import publish_runs
from medalla.sources.tables import TableSet


def publish_batch(tables_for_batch: Callable[[], TableSet], out_dir: str, batch: DataFrame) -> None:
    """Publish the runs present in one micro-batch (their ids are the only rows that
    reach the driver)."""
    run_ids = sorted(r[0] for r in batch.select("run_id").distinct().collect() if r[0] is not None)
    if run_ids:
        publish_runs(tables_for_batch(), out_dir, run_ids)


def start_publishing(spark: SparkSession, tables_for_batch: Callable[[], TableSet], raw_paths: Mapping[str, str],
                     out_dir: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the raw folders in ``raw_paths`` (table name -> folder).
    ``tables_for_batch`` builds a fresh table set per batch so newly landed files are
    read (give it the raw tables' schemas so a table without files yet still reads); it
    stops once the files present at start are handled."""
    tables = tables_for_batch()
    streams = []
    for name, path in raw_paths.items():
        schema = tables.schemas.get(name) or tables[name].schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(path).select("run_id"))
    runs = streams[0]
    for s in streams[1:]:
        runs = runs.unionByName(s)
    return (
        runs.writeStream.foreachBatch(lambda df, _batch_id: publish_batch(tables_for_batch, out_dir, df))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def run_publishing(spark: SparkSession, tables_for_batch: Callable[[], TableSet], raw_paths: Mapping[str, str],
                   out_dir: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Run the publishing stream until the files present at start are handled."""
    q = start_publishing(spark, tables_for_batch, raw_paths, out_dir, checkpoint_path, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
