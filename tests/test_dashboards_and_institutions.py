import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medalla import jobs, spec
from medalla.functions.metrics import exact_ratio
from medalla.functions.text import institution_named, year_named
from medalla.plans import dashboards, institutions, quality
from medalla.sources.tables import TableSet
from tests.helpers import table_set

DAY = dt.datetime(2025, 3, 1)


def test_names_in_questions(spark):
    cases = {"Matrículas em 2019 e 2021?": (2019, None), "ifpe08 em 2015x, (2016)": (2016, "IFPE08"), "IFBAÍ24 no ano_2021": (None, None),
             "se o IF abrir 122017": (None, None), "x_IFAB IFCD-CE/2100, 1899; 1900": (1900, "IFCD"), "": (None, None)}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", year_named("t"), institution_named("t")).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == cases


def test_exact_ratio_rounds_true_halves_only(spark):
    cases = [("1", "200", "0.01"), ("-1", "200", "-0.01"), ("0.999999", "200", "0.00"), ("1", "3", "0.33"), ("5", "0", None), (None, "2", None), ("7", "-2", "-3.50")]
    rows = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b string").select(F.col("a").cast("decimal(28,6)"), F.col("b").cast("decimal(28,6)"))
    assert [r[0] for r in rows.select(exact_ratio("a", "b")).collect()] == [None if want is None else Decimal(want) for *_, want in cases]


def school(spark):
    """Files of one institution under several spellings, made up for the test."""
    enrol = "raw_record_id long, run_id string, instance_key string, download_id long, record_hash string, source_row_number int, ano_base string, tipo_microdados string"
    lineage = [c.split()[0] for c in enrol.split(", ")]

    def table(domain, rows):
        names = sorted({c.raw for c in domain.columns if c.kind != "null"} - set(lineage))
        filled = [(k, "r", "one", d, f"h{k}", n, year, domain.tipo, *[cells.get(c) for c in names]) for k, (d, n, year, cells) in enumerate(rows)]
        return spark.createDataFrame(filled, enrol + "".join(f", {c} string" for c in names))

    names = ["Instituto Açaí", "INSTITUTO ACAI ", "Outro", "", None]
    old = [(1, n, "2020", {"instituicao": name, "vagas_ofertadas": "10", "total_de_inscritos": "25"}) for n, name in enumerate(names)]
    new = [(2, n, "2020", {"instituicao": name, "vagas_ofertadas": "10", "total_de_inscritos": "25"}) for n, name in enumerate([names[0], names[1], "Novo", names[1]])]
    again = [(2, 0, "2020", {"instituicao": "Novo"})]
    effic = [(4, n, "2020", {"instituicao": names[1], "categoria_da_situacao": c}) for n, c in enumerate(["Concluintes", "Evadidos", "Em curso"])]
    files = [(1, "success", "u", DAY, spec.ENROLMENT), (2, "success", "u", DAY + dt.timedelta(1), spec.ENROLMENT), (3, "failed", "u", DAY + dt.timedelta(2), spec.ENROLMENT), (4, "success", "v", DAY, spec.EFFICIENCY)]
    frames = {"enrol_src": table(spec.ENROLMENT_DOMAIN, old + new + again), "efficiency_src": table(spec.EFFICIENCY_DOMAIN, effic),
              "staff_src": table(spec.STAFF_DOMAIN, []), "finance_src": table(spec.FINANCE_DOMAIN, []),
              "file_downloads": spark.createDataFrame(files, "download_id long, status string, microdados_url string, started_at timestamp, tipo_microdados string"),
              "selections": spark.createDataFrame([("one", "2020", d.tipo, None, True) for d in spec.DOMAINS], "instance_key string, ano_base string, tipo_microdados string, configured_microdados_url string, is_active boolean")}
    return table_set(spark, frames)


def test_revision_lists_institutions_of_either_file(spark):
    got = {r.instituicao: (r.rows_before, r.rows_now, r.change_pct) for r in institutions.source_revision_impact(school(spark)).collect()}
    # Row 0 of the second file landed again with another name, and counts as that.
    assert got == {"instituto acai": (2, 2, 0), "outro": (1, 0, -100), "novo": (0, 2, None), None: (2, 0, -100)}


def test_scorecard_takes_the_newest_file_of_each_domain(spark):
    got = {r.instituicao: r for r in institutions.institution_scorecard(school(spark)).collect()}
    assert set(got) == {"instituto acai", "novo"}
    own = got["instituto acai"]
    assert (own.matriculas, own.vagas, own.inscritos_por_vaga, own.registros_eficiencia, own.taxa_conclusao, own.servidores) == (3, 30, Decimal("2.50"), 3, Decimal("33.33"), None)
    assert (got["novo"].matriculas, got["novo"].registros_eficiencia, got["novo"].taxa_evasao) == (2, None, None)


def test_every_dimension_of_a_panel_has_the_same_total(spark, sf001):
    tables = TableSet(spark, sf001)
    # Made up for the test: selections of the finance files, so that all four panels have rows.
    files = tables["finance_src"].select("instance_key", "ano_base", "tipo_microdados").distinct().withColumn("is_active", F.lit(True))
    tables = tables.with_table("selections", tables["selections"].unionByName(files, allowMissingColumns=True))
    filters = {"uf": ["SP", "MG", "CE"], "ano": [2019, 2020, 2021, 2022]}
    for wanted in (None, filters):
        sums = dashboards.dashboard_breakdowns(tables, wanted).groupBy("painel", "dimensao").agg(F.sum("total").alias("total")).collect()
        assert len({(r.painel, r.total) for r in sums}) == len({r.painel for r in sums})
        assert wanted or len(sums) == 22
    rows = dashboards.dashboard_breakdowns(tables, filters).filter("dimensao = 'uf'").collect()
    assert {r.valor for r in rows} <= {"SP", "MG", "CE"}
    with pytest.raises(ValueError):
        dashboards.dashboard_breakdowns(tables, {"cor": ["x"]})


def test_default_run_is_the_last_successful_one(spark):
    runs = [("a", "success", 5, 1), ("b", "success", 9, 0), ("c", "running", None, 20), ("d", "failed", 30, 2), ("e", "success", None, 40), ("f", "success", 9, 0)]
    frame = spark.createDataFrame(runs, "run_id string, status string, f int, s int").selectExpr("run_id", "status", "timestamp_seconds(f) finished_at", "timestamp_seconds(s) started_at")
    landed = spark.createDataFrame([("a",), ("c",)], "run_id string")
    tables = table_set(spark, {"load_runs": frame, "enrol_src": landed, "staff_src": landed.limit(0)})
    assert [quality.latest_run(tables), quality.latest_run(tables, "enrol_src"), quality.latest_run(tables, "staff_src")] == ["f", "a", None]


def test_profile_reads_one_run_only(spark, sf001):
    plan = jobs.payload_column_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(run_id," in plan
