"""Repairs of stored records: instance keys of landed rows, and the connections that instances belong to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.operators.backfill import mint_keys
from medalla.operators.joins import sized_broadcast
from medalla.operators.sinks import read_written, replace_groups, replace_partitions, scratch_path, spread_rows
from medalla.plans.staging import build_staging
from medalla.sources.tables import TableSet


def wrong_keys(tables: TableSet, raw: DataFrame) -> DataFrame:
    """(run_id, download_id, previous_key, right_key) of the raw rows whose instance key is missing or wrong.

    The right key is that of the row's download or, where the download isn't known, of its run. Rows without either have
    no right key and aren't listed. Only the different keys are looked up, about one row a file.
    """
    held = raw.select("run_id", "download_id", F.col("instance_key").alias("previous_key")).distinct()
    key_of = lambda table, key, name: tables[table].groupBy(key).agg(F.min("instance_key").alias(name))
    known = held.join(key_of("file_downloads", "download_id", "_file"), "download_id", "left").join(
        key_of("load_runs", "run_id", "_run"), "run_id", "left")
    right = known.withColumn("right_key", F.coalesce("_file", "_run")).where("right_key is not null and not right_key <=> previous_key")
    return right.select("run_id", "download_id", "previous_key", "right_key")


def repaired_rows(raw: DataFrame, wrong: DataFrame) -> DataFrame:
    """All raw rows of the runs that `wrong` names, with right instance keys.

    previous_key holds the stored key, and repaired tells whether it was replaced.
    """
    of_runs = raw.join(sized_broadcast(wrong.select("run_id").distinct()), "run_id", "left_semi").alias("r")
    same = [F.col(f"r.{a}").eqNullSafe(F.col(f"w.{b}")) for a, b in
            (("run_id", "run_id"), ("download_id", "download_id"), ("instance_key", "previous_key"))]
    found = of_runs.join(sized_broadcast(wrong).alias("w"), same, "left")
    key = F.coalesce("w.right_key", "r.instance_key").alias("instance_key")
    return found.select(*[key if c == "instance_key" else F.col(f"r.{c}") for c in raw.columns],
                        F.col("r.instance_key").alias("previous_key"), F.col("w.right_key").isNotNull().alias("repaired"))


def listed_rows(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Each repaired row once, with its stored and its right key; `staged` tells whether the staging rows hold it.

    All rows of a table may be repaired, so they are joined by sorting: no task holds a whole side.
    """
    kept = staged.where("repaired").select("raw_record_id", F.lit(True).alias("_kept"))
    listed = rows.where("repaired").dropDuplicates(["raw_record_id"]).join(kept.hint("merge"), "raw_record_id", "left")
    return listed.select("raw_record_id", "previous_key", "instance_key", F.col("_kept").isNotNull().alias("staged"))


def backfill_instance_keys(tables: TableSet, store_dir: str) -> DataFrame:
    """Writes right instance keys to the raw tables and stages the runs concerned again; returns the repaired rows.

    The raw tables lie under `store_dir`/raw and the staging tables under `store_dir`/staging, both by run; `tables` may
    read them from there. Only runs with a wrong key are written, and a table that isn't there yet starts with them.
    Staging is written before the raw rows, so a job that stops between them finds the same rows again. Each repaired row
    is listed once, with its stored and its right key and whether staging keeps it now.
    """
    spark = tables.spark

    def written(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "repair")
        df.write.parquet(path)
        return read_written(spark, path, df)

    lists = []
    for d in spec.DOMAINS:
        raw = tables[d.raw_table]
        wrong = written(wrong_keys(tables, raw))
        rows = written(repaired_rows(raw, wrong))
        spread = tables.with_table(d.raw_table, spread_rows(rows.select(*raw.columns, "repaired")))
        staged = written(build_staging(spread, d, lineage=["repaired"]))
        lists.append(written(listed_rows(rows, staged).select(F.lit(d.raw_table).alias("raw_table"), "*")))
        replace_groups(spark, staged.drop("repaired").withColumn("processed_at", F.current_timestamp()), f"{store_dir}/staging/{d.key}",
                       wrong.select("run_id").distinct(), ["run_id"])
        replace_partitions(spread_rows(rows.select(*raw.columns)), f"{store_dir}/raw/{d.raw_table}", ["run_id"])
    return reduce(DataFrame.unionByName, lists)


def connected_instances(instances: DataFrame) -> DataFrame:
    """The instances, each with a connection; `minted` marks those that had none.

    Instances without a connection key (null or blank) that read the same page get one new connection together, with a key
    made from its name. Without a page, each gets its own.
    """
    named = instances.withColumns({
        "connection_key": F.nullif(F.trim("connection_key"), F.lit("")),
        "connection_name": F.nullif(F.trim("connection_name"), F.lit(""))})
    page = F.coalesce(F.nullif(F.trim("page_url"), F.lit("")), "instance_key")
    keyed = named.where("connection_key is not null").withColumn("minted", F.lit(False))
    lacking = named.where("connection_key is null").withColumn("_page", page)
    new = lacking.groupBy("_page").agg(F.coalesce(F.min("connection_name"), F.min("instance_name"), F.min("instance_key")).alias("_name"))
    new = mint_keys(new.withColumn("_key", F.lit(None).cast("string")), "_key", F.col("_name"), [F.col("_page")],
                    taken=keyed.select(F.col("connection_key").alias("_key")))
    given = lacking.join(new, "_page").withColumns({
        "connection_key": F.col("_key"), "connection_name": F.col("_name"), "minted": F.lit(True)})
    return keyed.unionByName(given.select(*keyed.columns))


def backfill_connections(tables: TableSet) -> DataFrame:
    """One record per connection, from the configuration of its instances.

    Name and page are those of the instance changed last. A connection is active while one of its instances is active and
    not deleted. It counts as deleted when all its instances are, since the last one was.
    """
    live = F.col("is_active") & F.col("deleted_at").isNull()
    last = F.max_by(F.struct("connection_name", "page_url"), F.struct("updated_at", "instance_key"))
    found = connected_instances(tables["instances"]).groupBy("connection_key").agg(
        last.alias("_last"), F.coalesce(F.bool_or(live), F.lit(False)).alias("is_active"), F.count("*").alias("instance_count"),
        F.when(F.every(F.col("deleted_at").isNotNull()), F.max("deleted_at")).alias("deleted_at"), F.bool_or("minted").alias("minted"))
    return found.select("connection_key", "_last.*", "is_active", "deleted_at", "instance_count", "minted")
