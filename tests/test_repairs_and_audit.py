import datetime as dt

import pytest
from pyspark.sql import functions as F

from medalla import spec
from medalla.plans import column_audit, ingest, repair
from tests.helpers import table_set

RAW = ", ".join(f"{c} {t}" for c, t in {
    **dict.fromkeys(spec.LINEAGE_COLUMNS, "string"), "raw_record_id": "long", "download_id": "long", "source_row_number": "int",
    "ingested_at": "timestamp"}.items())


def raw_table(spark, domain, rows):
    """Rows made up for the test: (raw_record_id, run_id, instance_key, download_id, record_hash) of 2020."""
    columns = sorted({c.raw for c in domain.columns if c.kind != "null"} - set(spec.LINEAGE_COLUMNS))
    full = [(i, run, key, file, digest, None, 1, "f", "", "u", "2020", domain.tipo, None) for i, run, key, file, digest in rows]
    return spark.createDataFrame(full, RAW).select("*", *[F.lit("1").alias(c) for c in columns])


def stored(spark, rows, store=None):
    frames = {d.raw_table: raw_table(spark, d, rows if d.key == "finance" else []) for d in spec.DOMAINS}
    frames["file_downloads"] = spark.createDataFrame([(1, "a", "u"), (2, "b", "u")], "download_id long, instance_key string, microdados_url string")
    frames["load_runs"] = spark.createDataFrame([("r1", "a"), ("r2", "b"), ("r3", "c")], "run_id string, instance_key string")
    frames["selections"] = spark.createDataFrame(
        [(k, "2020", spec.FINANCE, None, True) for k in "ac"],
        "instance_key string, ano_base string, tipo_microdados string, configured_microdados_url string, is_active boolean")
    if store:
        frames["finance_src"] = spark.read.parquet(f"{store}/raw/finance_src").select(*frames["finance_src"].columns)
    return table_set(spark, frames)


def test_keys_come_from_the_download_then_the_run(spark, scratch):
    rows = [(1, "r1", "a", 1, "x"), (2, "r1", None, 1, "x"), (3, "r1", "c", 1, "y"), (3, "r1", "c", 1, "y"),  # 2 lands 1 again; 3 came twice
            (4, "r2", "a", 2, "z"),  # no selection for the right key
            (5, "r3", None, 9, "z"),  # unknown download
            (6, "r9", None, 9, "z"), (7, "r4", "c", 8, "q")]  # neither is known
    stored(spark, rows)["finance_src"].write.partitionBy("run_id").parquet(f"{scratch}/raw/finance_src")
    got = {tuple(r) for r in repair.backfill_instance_keys(stored(spark, rows, scratch), scratch).collect()}
    assert got == {("finance_src", 2, None, "a", True), ("finance_src", 3, "c", "a", True), ("finance_src", 4, "a", "b", False),
                   ("finance_src", 5, None, "c", True)}
    after = stored(spark, rows, scratch)
    assert sorted((r.raw_record_id, r.instance_key) for r in after["finance_src"].collect()) == [
        (1, "a"), (2, "a"), (3, "a"), (3, "a"), (4, "b"), (5, "c"), (6, None), (7, "c")]
    staged = spark.read.parquet(f"{scratch}/staging/finance")
    assert {(r.raw_record_id, r.instance_key) for r in staged.collect()} == {(2, "a"), (3, "a"), (5, "c")}
    assert repair.backfill_instance_keys(after, scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/raw/finance_src").count() == len(rows)


def test_rows_of_one_large_run_fill_several_tasks(spark, scratch):
    rows = spark.range(100_000).coalesce(1).select(F.lit("r1").alias("run_id"), F.col("id").alias("raw_record_id"), F.sha2(F.col("id").cast("string"), 256).alias("cell"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1MB")
    try:
        repair.spread_rows(rows).write.parquet(f"{scratch}/t")
    finally:
        spark.conf.set(name, before)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/t").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) < 60_000


def test_repaired_rows_meet_staging_without_a_broadcast(spark):
    rows = spark.createDataFrame([(1, None, "a", True), (1, None, "a", True), (2, "b", "a", True), (3, "a", "a", False)],
                                 "raw_record_id long, previous_key string, instance_key string, repaired boolean")
    listed = repair.listed_rows(rows, rows.where("raw_record_id <> 2").dropDuplicates(["raw_record_id"]))
    assert {tuple(r) for r in listed.collect()} == {(1, None, "a", True), (2, "b", "a", False)}
    assert "Broadcast" not in listed._jdf.queryExecution().executedPlan().toString()


def test_columns_kept_dropped_and_missed(spark):
    lines = {1: ["Nome UO;UO ;Extra;extra", "a;;x;y", "", ' ;"b;c";;z;more', "d"], 2: ["Cod_Ação", "1"], 3: ["UO", "1"]}
    frames = {d.raw_table: raw_table(spark, d, []) for d in spec.DOMAINS}
    frames["finance_src"] = frames["finance_src"].select(*spec.LINEAGE_COLUMNS, *[F.lit("").alias(c) for c in ("nomeuo", "uo", "cod_acao")])
    frames["source_lines"] = spark.createDataFrame(
        [(f, n, text) for f, texts in lines.items() for n, text in enumerate(texts, 1)], "download_id long, line_number int, line_text string")
    frames["file_downloads"] = spark.createDataFrame([(1, spec.FINANCE), (2, spec.FINANCE), (3, "Other")], "download_id long, tipo_microdados string")
    got = {tuple(r) for r in column_audit.audit_source_columns(table_set(spark, frames)).collect()}
    assert got == {(1, "nomeuo", "landed", 2), (1, "uo", "landed", 1), (1, "extra", "dropped", 2), (1, "cod_acao", "missing", 0),
                   (2, "cod_acao", "landed", 1), (2, "nomeuo", "missing", 0), (2, "uo", "missing", 0)}


def test_connections_of_instances(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [("i1", "I 1", "norte", "Old", "p1", True, day(1), None), ("i2", "I 2", "norte", "Norte", "p2", False, day(2), None),
            ("i3", "I 3", None, "Norte", "p3", True, day(1), None), ("i4", "I 4", " ", None, "p3", False, day(1), None),
            ("i5", "I 5", "sul", "Sul", "p5", True, day(1), day(3)), ("i6", "I 6", None, None, None, False, day(1), None)]
    frame = spark.createDataFrame(rows, "instance_key string, instance_name string, connection_key string, connection_name string, "
                                        "page_url string, is_active boolean, updated_at timestamp, deleted_at timestamp")
    got = {r.connection_key: r for r in repair.backfill_connections(table_set(spark, {"instances": frame})).collect()}
    assert set(got) == {"norte", "norte_02", "sul", "i_6"}
    assert (got["norte"].connection_name, got["norte"].page_url, got["norte"].is_active, got["norte"].minted) == ("Norte", "p2", True, False)
    assert (got["norte_02"].instance_count, got["norte_02"].is_active, got["norte_02"].minted) == (2, True, True)
    assert (got["sul"].is_active, got["sul"].deleted_at, got["i_6"].deleted_at) == (False, day(3), None)


def test_download_ids_without_row_numbers_are_an_error(spark):
    lines = lambda file: spark.createDataFrame([(file, 1, "UO"), (file, 2, "a")], "download_id long, line_number int, line_text string")
    lineage = ["run_id", "instance_key", "ano_base", "tipo_microdados", "source_file_name", "source_file_sha256", "microdados_url"]
    files = lambda file: spark.createDataFrame([(file, "r", "a", "2020", spec.FINANCE, "f", "", "u")], ["download_id", *lineage])
    landed = lambda file: ingest.land_domain_rows(lines(file), files(file), spec.FINANCE_DOMAIN, ["uo"]).collect()
    assert landed((1 << 31) - 1)[0].raw_record_id == ((1 << 31) - 1 << 32) + 1
    with pytest.raises(Exception, match="download id too large"):
        landed(1 << 31)
