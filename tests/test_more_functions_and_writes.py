import datetime as dt
import json

from pyspark.sql import functions as F

from medalla.functions import text


def test_small_text_helpers(spark):
    df = spark.createDataFrame(
        [(" 42 ", "", "abc", "Em 2019 e 2024 o IFPR e o IFSC; não 12024", "2026-03-15T12:00:00Z", '{"a":"1","b":"2"}'),
         ("x", None, "y", "nada", "2026-03-15T12:00:00", None)],
        "i string, a string, b string, t string, ts string, j string")
    rows = df.select(
        text.lenient_int("i").alias("n"), text.first_present("a", "b").alias("f"),
        text.year_mentions("t").alias("y"), text.institution_codes("t").alias("c"),
        text.parse_iso_utc("ts").alias("p"), text.json_merge("j", F.lit('{"b":"3","c":"4"}')).alias("m"),
    ).collect()
    assert rows[0].n == 42 and rows[1].n is None
    assert rows[0].f == "abc" and rows[1].f == "y"
    assert rows[0].y == ["2019", "2024"] and rows[0].c == ["IFPR", "IFSC"]
    assert rows[0].p == rows[1].p == dt.datetime(2026, 3, 15, 12, 0, 0)
    assert json.loads(rows[0].m) == {"a": "1", "b": "3", "c": "4"} and json.loads(rows[1].m) == {"b": "3", "c": "4"}
    nested = df.select(text.json_merge(F.lit('{"raw": {"n": 1}, "k": 2}'), F.lit('{"k": {"x": true}}')).alias("m"))
    assert json.loads(nested.first().m) == {"raw": {"n": 1}, "k": {"x": True}}


def test_apply_canonical(spark, sf001):
    from medalla.plans import cleansing
    from medalla.sources.tables import TableSet

    t = TableSet(spark, sf001)
    mapping = cleansing.canonicalize_categories(t)
    rows = t["enrol_src"].select("raw_record_id", "sexo")
    out = cleansing.apply_canonical(rows, "sexo", mapping, out="sexo_canonico")
    assert out.count() == rows.count()
    values = {r.sexo_canonico for r in out.select("sexo_canonico").distinct().collect()}
    assert values <= {"F", "M", "S", "I", None}
    unmapped = mapping.filter("column_name = 'sexo' AND canonical_value IS NULL").agg({"rows": "sum"}).first()[0]
    assert out.filter("sexo IS NOT NULL AND sexo_canonico IS NULL").count() == (unmapped or 0)
