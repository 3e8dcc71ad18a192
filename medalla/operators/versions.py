"""Refreshes that readers see at once or not at all.

Each refresh writes a folder of its own under a root. A log beside these folders names the current one. A row is added to
the log, as one file, only when the new folder is complete; a refresh that fails at any point leaves readers with the old
one. Old folders stay, so running readers can finish; whoever owns the root decides when to remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from medalla.operators.sinks import path_exists

_LOG = "number long, folder string, made_at timestamp"


def new_version(root: str) -> str:
    """A folder name under `root` that no other refresh has."""
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder that readers should use, or None before the first refresh is complete."""
    log = f"{root.rstrip('/')}/versions"
    if not path_exists(spark, log):
        return None
    last = spark.read.schema(_LOG).parquet(log).agg(F.max(F.struct("number", "made_at", "folder")).alias("last")).first()["last"]
    return last and f"{root.rstrip('/')}/{last['folder']}"


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """Lets readers of `root` use the folder `version`, which must be complete."""
    log = f"{root.rstrip('/')}/versions"
    before = spark.read.schema(_LOG).parquet(log).agg(F.max("number")).first()[0] if path_exists(spark, log) else None
    row = spark.range(1).select(F.lit((before or 0) + 1).cast("long").alias("number"), F.lit(version.rsplit("/", 1)[-1]).alias("folder"),
                                F.current_timestamp().alias("made_at"))
    row.coalesce(1).write.mode("append").parquet(log)
