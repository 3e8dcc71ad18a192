import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from medalla import spec
from medalla.plans import curated, quality, staging
from tests.helpers import table_set

T0 = dt.datetime(2026, 1, 1)


def _enrol_rows(spark, rows):
    """rows: (id, instance_key, record_hash, download_id, ano_base, extra business values...)"""
    cols = [f"{c} string" for c in ("ano", "instituicao", "regiao", "uf", "municipio", "sexo", "cor_raca",
                                    "renda_familiar", "faixa_etaria", "situacao_de_matricula", "modalidade_de_ensino",
                                    "tipo_de_curso", "tipo_de_oferta", "turno", "eixo_tecnologico",
                                    "subeixo_tecnologico", "nome_de_curso", "total_de_inscritos", "vagas_ofertadas")]
    schema = ("raw_record_id long, run_id string, instance_key string, download_id long, record_hash string, "
              "source_record_id string, source_row_number int, source_file_name string, source_file_sha256 string, "
              "source_url string, ano_base string, tipo_microdados string, ingested_at timestamp, " + ", ".join(cols))
    out = []
    for rid, inst, h, did, ano_base, ano, uf, inscritos in rows:
        out.append((rid, "r1", inst, did, h, str(rid), rid, "f.csv", "", "u", ano_base, spec.ENROLMENT, T0,
                    ano, "IF X", "Sul", uf, "M", "F", "Parda", "A", "B", "Em curso", "Presencial", "Técnico", "A",
                    "Noturno", "E", "S", "Curso", inscritos, "10"))
    return spark.createDataFrame(out, schema)


def _meta(spark, selections, downloads):
    sel = spark.createDataFrame(selections, "selection_id long, instance_key string, ano_base string, "
                                "tipo_microdados string, configured_microdados_url string, is_active boolean")
    dl = spark.createDataFrame(downloads, "download_id long, microdados_url string")
    return sel, dl


def test_dedup_keeps_latest_after_selection(spark):
    rows = [(1, "a", "h1", 10, "2024", "2024", "PR", "1"), (5, "a", "h1", 10, "2024", "2024", "PR", "1"),
            (2, "a", "h2", 10, "2024", "2024", "PR", "1"), (3, "b", "h1", 10, "2024", "2024", "PR", "1"),
            (4, None, "h1", 10, "2024", "2024", "PR", "1"), (6, None, "h1", 10, "2024", "2024", "PR", "1"),
            (5, "a", "h1", 10, "2024", "2024", "PR", "1")]
    sel, dl = _meta(spark, [(1, "a", "2024", spec.ENROLMENT, None, True), (2, "b", "2024", spec.ENROLMENT, None, True)],
                    [(10, "u10")])
    t = table_set(spark, {"enrol_src": _enrol_rows(spark, rows), "selections": sel, "file_downloads": dl})
    ids = sorted(r.raw_record_id for r in staging.build_staging(t, "enrolment").collect())
    assert ids == [2, 3, 5]


def test_selection_pinned_url_and_missing_download(spark):
    rows = [(1, "a", "h1", 10, "2024", "2024", "PR", "1"), (2, "a", "h2", 11, "2024", "2024", "PR", "1"),
            (3, "a", "h3", 12, "2024", "2024", "PR", "1"), (4, "c", "h4", 12, "2024", "2024", "PR", "1")]
    sel, dl = _meta(spark, [(1, "a", "2024", spec.ENROLMENT, "u11", True), (2, "c", "2024", spec.ENROLMENT, None, True),
                            (3, "a", "2024", spec.ENROLMENT, None, False)], [(10, "u10"), (11, "u11")])
    t = table_set(spark, {"enrol_src": _enrol_rows(spark, rows), "selections": sel, "file_downloads": dl})
    # pinned selection matches only download 11; download 12 has no row, so only unpinned selections match it.
    assert sorted(r.raw_record_id for r in staging.build_staging(t, "enrolment").collect()) == [2, 4]


def test_typing_and_completeness(spark):
    rows = [(1, "a", "h1", 10, "2024", "2024", "PR", "1.234,56"), (2, "a", "h2", 10, "2024", "2024\n", "", "12.5"),
            (3, "a", "h3", 10, "2024", "24", "SC", "x")]
    sel, dl = _meta(spark, [(1, "a", "2024", spec.ENROLMENT, None, True)], [(10, "u10")])
    empty = {d.raw_table: spark.createDataFrame([], _enrol_rows(spark, rows).schema).select(
        *[c for c in _enrol_rows(spark, rows).columns]) for d in spec.DOMAINS if d.raw_table != "enrol_src"}
    frames = {"enrol_src": _enrol_rows(spark, rows), "selections": sel, "file_downloads": dl}
    for d in spec.DOMAINS[1:]:
        cols = spec.LINEAGE_COLUMNS + tuple(sorted({c.raw for c in d.columns if c.kind != "null"} - set(spec.LINEAGE_COLUMNS)))
        frames[d.raw_table] = spark.createDataFrame([], ", ".join(
            f"{c} {'long' if c in ('raw_record_id', 'download_id') else 'int' if c == 'source_row_number' else 'timestamp' if c == 'ingested_at' else 'string'}"
            for c in cols))
    del empty
    t = table_set(spark, frames)
    got = {r.raw_record_id: (r.ano, r.uf, r.total_inscritos) for r in staging.build_staging(t, "enrolment").collect()}
    assert got == {1: (2024, "PR", Decimal("1234.56")), 2: (None, None, Decimal("125")), 3: (24, "SC", None)}
    q = curated.data_quality_by_run(t).collect()
    assert len(q) == 1 and q[0].registros == 3 and q[0].registros_sem_uf == 1 and q[0].pct_sem_uf == Decimal("33.33")
    loss = quality.staging_loss_breakdown(t).filter(F.col("tipo_microdados") == spec.ENROLMENT).collect()[0]
    assert loss.distinct_rows == loss.not_selected + loss.duplicates + loss.staged


def test_curated_invariants_on_sample(spark, sf001):
    from medalla.sources.tables import TableSet

    t = TableSet(spark, sf001)
    staged = staging.build_staging(t, "enrolment").count()
    for rel in (curated.enrolment_profile, curated.enrolment_offer, curated.enrolment_dashboard_table):
        assert rel(t).agg(F.sum("matriculas")).first()[0] == staged
    assert curated.efficiency_dashboard_table(t).exceptAll(curated.efficiency_status(t)).count() == 0
    # The long table's enrolment part is the same from the profile relation as from the fast table.
    from_fast = curated.kpi_summary_long(t).filter(F.col("dominio") == "matriculas").drop("dominio", "indicador")
    from_profile = curated.enrolment_profile(t).groupBy(*curated.LONG_KEYS).agg(
        F.sum("matriculas").cast("decimal(28,6)").alias("valor"))
    assert from_fast.exceptAll(from_profile.select(*from_fast.columns)).count() == 0
    rollups = curated.enrolment_one_dim_rollups(t)
    for name, extra in curated.ROLLUP_SETS.items():
        part = rollups.filter(F.col("rollup") == name)
        direct = curated.enrolment_dashboard_table(t).groupBy(*curated.ROLLUP_ORG, *extra).agg(
            F.sum("matriculas").alias("m"))
        assert part.count() == direct.count()
        assert part.agg(F.sum("matriculas")).first()[0] == staged


def test_content_dedup_option_collapses_repeated_business_rows(spark, sf001):
    from medalla.plans import quality
    from medalla.sources.tables import TableSet

    t = TableSet(spark, sf001)
    default = staging.build_staging(t, "enrolment").count()
    by_content = staging.build_staging(t, "enrolment", dedup_on_content=True).count()
    repeats = quality.business_duplicate_rows(t).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert by_content < default and default - by_content <= repeats
