"""Spark session defaults for running the jobs.

On a cluster, size shuffles from the data rather than the core count: the widest
shuffle (the staging dedup) moves roughly the staged columns of every selected raw row,
so set ``spark.sql.shuffle.partitions`` (or AQE's
``spark.sql.adaptive.coalescePartitions.initialPartitionNum``) to about that volume
divided by 128 MB and let AQE coalesce small partitions and split skewed ones.
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Runtime broadcast only for sides AQE measured below this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "medalla",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A SparkSession with the library's defaults; ``extra`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel(os.environ.get("MEDALLA_LOG_LEVEL", "ERROR"))
    return spark
