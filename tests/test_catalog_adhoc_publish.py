import json

import pytest
from pyspark.sql import functions as F

from medalla import jobs
from medalla.plans import adhoc, catalog, sync
from medalla.sources.report_payload import EmptyCatalog, decode_catalog, require_entries
from medalla.sources.tables import TableSet
from tests.helpers import table_set

COLUMNS = [{"N": "G0", "DN": "years"}, {"N": "G1", "DN": "areas"}, {"N": "M0", "DN": "links"}]
ROWS = [
    {"S": COLUMNS, "C": [1, 0, 3]},
    {"R": 2, "C": [0]},  # year and area as in the row before
    {"C": [0, 1, 1]},
    {"R": 1, "C": [0, 2]},
    {"C": [1, 0, 3]},  # listed twice
    {"G0": "2017", "G1": "Servidores", "M0": "https://files.example/staff-17.csv"},
]
DICTIONARIES = {
    "years": ["2019", "2021"],
    "areas": ["Eficiência Acadêmica", "Matrículas"],
    "links": ["'https://files.example/eff-b.csv'", "'https://files.example/enrol.csv'",
              "'https://files.example/eff-19.csv'", "'https://files.example/eff-a.csv'"],
}
PAYLOAD = {"results": [{"result": {"data": {"dsr": {"DS": [{"ValueDicts": DICTIONARIES, "PH": [{"DM0": ROWS}]}]}}}}]}


def test_decode_compressed_rows(spark):
    df = spark.createDataFrame([("c1", json.dumps(PAYLOAD)), ("c2", json.dumps({"results": []}))],
                               "capture_id string, payload string")
    out = decode_catalog(df).orderBy("position").collect()
    assert [(r.ano_base, r.tipo_microdados, r.microdados_url) for r in out] == [
        ("2021", "Eficiência Acadêmica", "https://files.example/eff-a.csv"),
        ("2021", "Eficiência Acadêmica", "https://files.example/eff-b.csv"),
        ("2019", "Matrículas", "https://files.example/enrol.csv"),
        ("2019", "Eficiência Acadêmica", "https://files.example/eff-19.csv"),
        ("2017", "Servidores", "https://files.example/staff-17.csv"),
    ]
    with pytest.raises(EmptyCatalog):
        require_entries(decode_catalog(df), df)


def test_bounded_query(spark):
    t = table_set(spark, {"nums": spark.range(10).withColumnRenamed("id", "n")})
    out = adhoc.bounded_query(t, "SELECT n FROM nums ORDER BY n", 3, views=["nums"]).collect()
    assert [r.n for r in out] == [0, 1, 2] and all(r.truncated for r in out)
    out = adhoc.bounded_query(t, "SELECT n FROM nums WHERE n < 2", 3, views=["nums"]).collect()
    assert len(out) == 2 and not any(r.truncated for r in out)
    for bad in ["SELECT 1; DROP TABLE nums", "DROP TABLE nums", "INSERT INTO nums VALUES (1)",
                "SELECT java_method('java.lang.System', 'getProperty', 'user.home')", "SELECT REFLECT ('a', 'b')"]:
        with pytest.raises(Exception):
            adhoc.bounded_query(t, bad, 3).collect()
    assert spark.table("nums").count() == 10


def test_manifest_hash_matches_text(spark, sf001):
    import hashlib

    for r in jobs.build_download_manifest(spark, sf001).collect():
        assert hashlib.sha256(r.manifest_json.encode()).hexdigest() == r.manifest_sha256
        doc = json.loads(r.manifest_json)
        assert list(doc) == sorted(doc) and len(doc["downloads"]) == r.download_count


def test_select_catalog_entries_flags_and_strict(spark, sf001):
    t = TableSet(spark, sf001)
    out = catalog.select_catalog_entries(t)
    missing = out.filter(F.col("status") == "missing").count()
    assert out.filter(F.col("status") == "selected").count() > 0
    if missing:
        with pytest.raises(catalog.MissingCatalogEntries):
            catalog.select_catalog_entries(t, strict=True)


def test_publish_counts_match_relations(spark, sf0001, scratch):
    counts = {r.relation_name: r.row_count for r in jobs.publish_curated_layer(spark, sf0001, scratch).collect()}
    assert counts["enrolment_dashboard_table"] == jobs.enrolment_dashboard_table(spark, sf0001).count()
    assert counts["kpi_summary_long"] == jobs.kpi_summary_long(spark, sf0001).count()
    assert len(counts) == 13
    spark.read.parquet(f"{scratch}/curated/enrolment_dashboard_table").createOrReplaceTempView("fast_table")
    plan = spark.sql("EXPLAIN FORMATTED SELECT SUM(matriculas) FROM fast_table WHERE ano = 2024").first()[0]
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_sync_is_rerunnable(spark, sf001, scratch):
    t = TableSet(spark, sf001)
    first = {r.step: r.rows for r in sync.sync_instance_run(t, scratch).collect()}
    second = {r.step: r.rows for r in sync.sync_instance_run(t, scratch).collect()}
    assert first == second and "failed_step" not in first
    stored = spark.read.parquet(f"{scratch}/runs").collect()
    assert len(stored) == 1 and stored[0].status == "success"
    summary = json.loads(stored[0].run_summary_json)
    assert summary["finalize"] == {"status": "success"}
    assert summary["quality"]["status"] in ("passed", "failed") and summary["checks"]["raw_total"] == first["extract_raw"]
    staged = spark.read.parquet(f"{scratch}/staging_summary").collect()
    assert len(staged) == 1 and staged[0].deduplicated_record_count == first["materialize_staging"]


def test_reports_over_published_layer_equal_recomputed(spark, sf0001, scratch):
    from medalla.plans import publish, reports

    t = TableSet(spark, sf0001)
    publish.publish_curated_layer(t, scratch).collect()
    bound = publish.bind_published(t, scratch)
    for fn in (reports.enrolment_kpis, reports.top_courses_by_offer, reports.efficiency_kpis, reports.staff_kpis,
               reports.kpi_totals_by_domain_year, reports.latest_ingestions):
        a, b = fn(t), fn(bound)
        assert a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def test_land_files_counts_quarantine_and_status(spark, sf001, scratch):
    from medalla.plans import ingest

    t = TableSet(spark, sf001)
    downloads = t["file_downloads"].join(t["source_lines"].select("download_id").distinct(), "download_id", "left_semi")
    lines = t["source_lines"]
    landed = {r.download_id: r.landed_rows for r in ingest.land_files(t, lines, downloads, scratch).collect()}
    again = {r.download_id: r.landed_rows for r in ingest.land_files(t, lines, downloads, scratch).collect()}
    assert landed == again and landed
    data_lines = {r.download_id: r.n for r in lines.filter("line_number > 1 AND line_text <> ''").groupBy(
        "download_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for did, n in landed.items():
        assert n == data_lines.get(did, 0)
    status = {r.download_id: (r.status, r.row_count_raw) for r in spark.read.parquet(f"{scratch}/downloads").collect()}
    assert all(status[d] == ("success", n) for d, n in landed.items())
    q = spark.read.parquet(f"{scratch}/quarantine").filter(F.col("error_type") == "csv_extra_columns").count()
    assert q == ingest.quarantine_extra_cells(t).count()


def test_files_land_one_by_one_as_they_land_together(spark, scratch):
    from medalla import spec
    from medalla.plans import ingest
    from tests.helpers import table_set

    # Made-up files of one run: an extra cell, only a header, and a domain nobody knows.
    texts = {1: ["Classe;Padrão", "D;1;more", "E;2"], 2: ["Classe;Padrão"], 3: ["a;b", "x;y", "", "z;w"], 4: ["Classe", "C,"]}
    lines = spark.createDataFrame([(d, i, t) for d, text in texts.items() for i, t in enumerate(text, 1)],
                                  "download_id long, line_number int, line_text string")
    downloads = spark.createDataFrame(
        [(d, "r", "i", "2024", "weather" if d == 3 else spec.STAFF, f"u{d}", f"{d}.csv", "", None, "running", None)
         for d in texts], "download_id long, run_id string, instance_key string, ano_base string, tipo_microdados string, "
        "microdados_url string, source_file_name string, source_file_sha256 string, row_count_raw long, status string, "
        "finished_at timestamp")
    types = {"raw_record_id": "long", "download_id": "long", "source_row_number": "int", "ingested_at": "timestamp"}
    t = table_set(spark, {d.raw_table: spark.createDataFrame([], ", ".join(
        f"{c} {types.get(c, 'string')}" for c in [*spec.LINEAGE_COLUMNS, "classe"])) for d in spec.DOMAINS})
    ingest.land_files(t, lines, downloads, f"{scratch}/together")
    for some in ("download_id < 3", "download_id >= 3"):
        ingest.land_files(t, lines.filter(some), downloads.filter(some), f"{scratch}/apart")

    def rows(name, *columns):
        both = [spark.read.parquet(f"{scratch}/{way}/{name}").select(*columns).collect() for way in ("together", "apart")]
        assert sorted(map(str, both[0])) == sorted(map(str, both[1]))
        return {tuple(r) for r in both[1]}

    assert rows("quarantine", "download_id", "source_row_number", "error_type", "raw_line_text") == {
        (1, 1, "csv_extra_columns", "D;1;more"), (4, 1, "csv_extra_columns", "C,"),
        (3, 1, "unsupported_domain", "x;y"), (3, 2, "unsupported_domain", "z;w")}
    assert len(rows("download_columns", "download_id", "column_position", "column_name")) == 7
    assert rows("downloads", "download_id", "status", "row_count_raw") == {
        (1, "success", 2), (2, "success", 0), (3, "failed", None), (4, "success", 1)}


def test_bounded_query_over_curated_relation(spark, sf0001):
    t = TableSet(spark, sf0001)
    out = adhoc.bounded_query(
        t, "SELECT uf, SUM(matriculas) AS m FROM enrolment_dashboard_table GROUP BY uf ORDER BY m DESC", 5,
        views=["enrolment_dashboard_table"]).collect()
    assert 0 < len(out) <= 5 and "truncated" in out[0].asDict()


def test_explicit_triples_and_strict_failure(spark):
    # Made-up catalogue and selections for the test.
    downloads = spark.createDataFrame(
        [("2024", "Matrículas", "u/m2024"), ("2024", "Servidores", "u/s2024")],
        "ano_base string, tipo_microdados string, microdados_url string")
    sel = spark.createDataFrame(
        [("i", "2024", "Matrículas", "u/m2024", True)],
        "instance_key string, ano_base string, tipo_microdados string, configured_microdados_url string, is_active boolean")
    t = table_set(spark, {"file_downloads": downloads, "selections": sel})
    out = catalog.select_catalog_entries(t, strict=True).collect()
    assert [(r.microdados_url, r.selection_source, r.status, r.selection_rank) for r in out] == [
        ("u/m2024", "selected_downloads", "selected", 1)]
    flags = {r.microdados_url: r.is_selected for r in catalog.catalog_selection_flags(t).collect()}
    assert flags == {"u/m2024": True, "u/s2024": False}
    missing = spark.createDataFrame([("i", "2023", "Financeiro", None, True)], sel.schema)
    with pytest.raises(catalog.MissingCatalogEntries, match="2023/Financeiro"):
        catalog.select_catalog_entries(table_set(spark, {"file_downloads": downloads, "selections": missing}),
                                       strict=True)


def test_incremental_publish_equals_full(spark, sf001, scratch):
    from medalla import spec
    from medalla.plans import publish

    t = TableSet(spark, sf001)
    runs_with_rows = sorted(r.run_id for r in t["enrol_src"].select("run_id").distinct().collect())
    late = runs_with_rows[-1]
    # First publish without the late run's raw rows, then add the run incrementally (twice).
    early = t
    for d in spec.DOMAINS:
        early = early.with_table(d.raw_table, t[d.raw_table].filter(F.col("run_id") != late))
    inc = f"{scratch}/inc"
    publish.publish_curated_layer(early, inc).collect()
    publish.publish_runs(t, inc, [late]).collect()
    publish.publish_runs(t, inc, [late]).collect()
    full = f"{scratch}/full"
    publish.publish_curated_layer(t, full).collect()
    from pyspark.errors import AnalysisException

    def rows(path):
        try:
            df = spark.read.parquet(path).drop("processed_at")
        except AnalysisException:
            return None
        return df.select(*sorted(df.columns))

    paths = [f"curated/{n}" for n, _b, _p in publish.RELATIONS] + [f"staging/{d.key}" for d in spec.DOMAINS]
    for rel in paths:
        a, b = rows(f"{full}/{rel}"), rows(f"{inc}/{rel}")
        if a is None or b is None:
            assert (a is None or a.count() == 0) and (b is None or b.count() == 0), rel
            continue
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, rel


def test_routed_totals_same_from_fast_table_and_staging(spark, sf0001, scratch):
    from medalla.plans import publish, reports

    t = TableSet(spark, sf0001)
    publish.publish_curated_layer(t, scratch).collect()
    bound = publish.bind_published(t, scratch)
    direct, routed = reports.routed_enrolment_totals(t), reports.routed_enrolment_totals(bound)
    assert direct.exceptAll(routed).count() == 0 and routed.exceptAll(direct).count() == 0
    wide = reports.routed_enrolment_totals(bound, ["ano", "eixo_tecnologico"])
    assert wide.agg(F.sum("matriculas")).first()[0] == direct.agg(F.sum("matriculas")).first()[0]
