from pyspark.sql import functions as F

from medalla.operators.backfill import mint_keys, propagate_status


def test_mint_keys_numbers_after_existing(spark):
    df = spark.createDataFrame(
        [("painel_norte", "Painel Norte", 1), (None, "Painel Norte", 2), (None, "Painel  Norte!", 3),
         (None, "Painel Sul", 4), (None, "", 5)], "k string, name string, id int")
    got = {r.id: r.k for r in mint_keys(df, "k", F.col("name"), [F.col("id")]).collect()}
    assert got == {1: "painel_norte", 2: "painel_norte_02", 3: "painel_norte_03", 4: "painel_sul", 5: "item"}


def test_minted_keys_never_repeat_a_key_that_ends_in_a_number(spark):
    rows = [("campus_2024", "x", 1), (None, "Campus 2024", 2), (None, "Polo", 3), (None, "Polo", 4), (None, "Polo 02", 5)]
    rows += [(None, "Sede", 100 + i) for i in range(101)]
    df = spark.createDataFrame(rows, "k string, name string, id int")
    got = {r.id: r.k for r in mint_keys(df, "k", F.col("name"), [F.col("id")]).collect()}
    assert len(set(got.values())) == len(rows)
    assert (got[2], got[5], got[200]) == ("campus_2024_02", "polo_02", "sede_101")


def test_propagate_status(spark):
    parents = spark.createDataFrame([("a",), ("b",), ("c",)], "p string")
    children = spark.createDataFrame([("a", True), ("a", False), ("b", False)], "p string, active boolean")
    got = {r.p: r.active for r in propagate_status(parents, children, "p", "active").collect()}
    assert got == {"a": True, "b": False, "c": False}
