import datetime as dt
import random

from pyspark.sql import functions as F

from medalla import spec
from medalla.plans import quality
from tests.helpers import table_set

T = dt.datetime(2026, 3, 15, 12, 0, 0)


def _raw(spark, table, rows):
    schema = ("raw_record_id long, run_id string, instance_key string, download_id long, record_hash string, "
              "source_record_id string, source_row_number int, source_file_name string, source_file_sha256 string, "
              "source_url string, ano_base string, tipo_microdados string, ingested_at timestamp, a string, b string")
    return spark.createDataFrame(rows, schema)


def _empty_raw(spark):
    return _raw(spark, None, [])


def test_manifest_reconciliation(spark):
    downloads = spark.createDataFrame(
        [(1, "r", spec.ENROLMENT, "f1", 5, "success"), (2, "r", spec.STAFF, "f2", 3, "success"),
         (4, "r", spec.STAFF, "f4", None, "success"), (5, "r", spec.STAFF, "f5", 9, "running")],
        "download_id long, run_id string, tipo_microdados string, source_file_name string, row_count_raw long, status string")
    raw = _raw(spark, "enrol_src", [(i, "r", "a", d, "h", "x", i, f"f{d}", "", "u", "2024", spec.ENROLMENT, T, "1", "2")
                                    for i, d in enumerate([1] * 5 + [2] * 2 + [3])])
    t = table_set(spark, {"file_downloads": downloads, "enrol_src": raw, "efficiency_src": _empty_raw(spark),
                          "staff_src": _empty_raw(spark), "finance_src": _empty_raw(spark)})
    got = {r.download_id: (r.manifest_rows, r.landed_rows, r.status) for r in quality.manifest_reconciliation(t).collect()}
    assert got == {1: (5, 5, "OK"), 2: (3, 2, "DIVERGENTE"), 4: (None, 0, "DIVERGENTE")}


def test_payload_profile_examples_repeat_per_row(spark):
    raw = _raw(spark, "enrol_src", [(1, "r", "a", 1, "h", "x", 1, "f", "", "u", "2024", spec.ENROLMENT, T, "1", ""),
                                    (2, "r", "a", 1, "h", "x", 2, "f", "", "u", "2024", spec.ENROLMENT, T, "1", "x"),
                                    (3, "r", "a", 1, "h", "x", 3, "f", "", "u", "2024", spec.ENROLMENT, T, "2", None)])
    t = table_set(spark, {"enrol_src": raw})
    got = {r.column_name: (r.populated_rows, r.distinct_values, r.example_values)
           for r in quality.payload_column_profile(t, run_id="r", n=5).collect()}
    assert got == {"a": (3, 2, ["1", "1", "2"]), "b": (1, 1, ["x"])}
    got = {r.column_name: r.example_values for r in quality.payload_column_profile(t, run_id="r", n=1).collect()}
    assert got == {"a": ["1", "1"], "b": ["x"]}


def test_approx_distinct_within_five_percent(spark):
    n = 20000
    df = spark.range(n).select(
        F.lit("IF").alias("instituicao"), F.lit("2024").alias("ano_base"),
        (F.col("id") % 15000).cast("string").alias("codigo_da_matricula"))
    t = table_set(spark, {"enrol_src": df})
    r = quality.approx_distinct_enrolment_codes(t).collect()[0]
    assert r.rows == n and abs(r.distinct_codigos - 15000) / 15000 <= 0.05
