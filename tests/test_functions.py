import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from medalla.functions import metrics, text
from tests.helpers import one_column


def test_brazilian_numbers(spark):
    cases = {"1.234,56": Decimal("1234.56"), "  7 ": Decimal("7"), "": None, "abc": None, "-3,5": Decimal("-3.5"),
             "1e3": None, "12.5": Decimal("125"), "1,2,3": None, "4.5": Decimal("45"), None: None, " ": None,
             "12\n": None}
    rows = one_column(spark, list(cases)).select("x", text.br_number("x").alias("n")).collect()
    got = {r.x: r.n for r in rows}
    for k, v in cases.items():
        assert (got[k] is None and v is None) or got[k] == v, (k, got[k], v)


def test_safe_year(spark):
    cases = {"2024": 2024, " 2024": None, "20245": None, "": None, "24": 24, "2024\n": None, "0099": 99, None: None}
    rows = one_column(spark, list(cases)).select("x", text.safe_year("x").alias("y")).collect()
    assert {r.x: r.y for r in rows} == cases


def test_normalize_column_names(spark):
    cases = {
        "Código do Município com DV": "codigo_do_municipio_com_dv",
        "Cor / Raça": "cor_raca",
        "___": "coluna",
        "Código_da_Unidade_de_Ensino___SISTEC": "codigo_da_unidade_de_ensino_sistec",
        "  Coluna Nova  ": "coluna_nova",
        "": "coluna",
    }
    rows = one_column(spark, list(cases)).select("x", text.normalize_name("x").alias("n")).collect()
    assert {r.x: r.n for r in rows} == cases


def test_fold_key(spark):
    rows = one_column(spark, [" Não Declarada ", "EDUCAÇÃO a distância", "S/I"]).select(
        text.fold_key("x").alias("k")).collect()
    assert [r.k for r in rows] == ["nao declarada", "educacao a distancia", "s/i"]


def test_year_in_text_and_file_name(spark):
    rows = spark.createDataFrame(
        [("microdados_2024_matriculas.csv.gz", "https://h.example/a/b/microdados_2024.csv.gz?x=1"),
         ("sem_ano.csv", "https://h.example/")], "f string, u string").select(
        text.year_in_text("f").alias("y"), text.file_name_from_url("u", F.lit("2024.csv")).alias("n")).collect()
    assert [(r.y, r.n) for r in rows] == [("2024", "microdados_2024.csv.gz"), (None, "2024.csv")]


def test_record_hash_is_hex_sha256(spark):
    rows = spark.createDataFrame([("abc-1", "2024", "123,45")], "id string, ano string, valor string").select(
        text.record_hash(["id", "ano", "valor"]).alias("h")).collect()
    assert len(rows[0].h) == 64 and all(c in "0123456789abcdef" for c in rows[0].h)


def test_percent_ratio_and_duration(spark):
    df = spark.createDataFrame(
        [(1, 3, Decimal("10"), Decimal("4"), dt.datetime(2026, 1, 1, 0, 0, 0, 200000), dt.datetime(2026, 1, 1, 0, 0, 1, 900000)),
         (0, 0, Decimal("1"), Decimal("0"), dt.datetime(2026, 1, 1), None)],
        "n long, t long, a decimal(28,6), b decimal(28,6), s timestamp, e timestamp")
    rows = df.select(metrics.pct("n", "t").alias("p"), metrics.ratio("a", "b").alias("r"),
                     metrics.duration_seconds("s", "e").alias("d")).collect()
    assert rows[0].p == Decimal("33.33") and rows[0].r == Decimal("2.50") and rows[0].d == 2
    assert rows[1].p is None and rows[1].r is None and rows[1].d is None
