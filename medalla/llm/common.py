"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: monotonically_increasing_id() puts the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share: the session's `spark.checkpoint.dir`.

    Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs begun in here delete their shuffle files when they end.

    Otherwise these stay until the driver collects its garbage, and those of many steps fill the executors' disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of `df`, written once to the shared checkpoint folder and read from there.

    Later stages then neither recompute `df` nor depend on the executors that made it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `checkpointed`, but as a table of its own, about which Spark infers nothing from how it was made.

    In loops those inferences multiply with each turn, until planning takes longer than the work. The shuffle files of
    the job go when it ends.
    """
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, even where `body` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def number_rows(rows: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Adds `name`: 0, 1, 2, … over all rows in ascending order of `order_by` (nulls first).

    The rows are dealt by range and sorted, so no task holds them all. A row's number is its place in its
    partition plus the rows of the partitions before; only one count per partition is gathered. Rows that are
    equal in `order_by` are split by their place in the input, so one frequent key fills several partitions.
    Pass narrow rows: they are written once to the checkpoint folder.
    """
    place = F.monotonically_increasing_id()
    keys = [*order_by, "_tie"]
    ordered = checkpointed(rows.withColumn("_tie", place).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie"))
    placed = ordered.withColumn("_id", place).withColumn("_part", F.shiftright("_id", _PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = placed.join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, F.col("_start") + F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)).drop("_part", "_start", "_id")
