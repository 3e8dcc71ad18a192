import pytest
from pyspark.sql import functions as F

from medalla.operators.versions import current_version, make_current, new_version
from medalla.plans import publish
from tests.helpers import table_set


def one_relation(monkeypatch):
    """Publishes only a relation made up for the test, besides empty staging."""
    monkeypatch.setattr(publish, "write_staging", lambda tables, out_dir: tables)
    monkeypatch.setattr(publish, "RELATIONS", [("first", lambda t: t["numbers"], None), ("second", lambda t: t["numbers"].where("id > 1"), None)])
    monkeypatch.setattr(publish.spec, "DOMAINS", ())


def test_readers_follow_the_last_complete_version(spark, scratch):
    assert current_version(spark, scratch) is None
    old, new = new_version(scratch), new_version(scratch)
    make_current(spark, scratch, old)
    assert current_version(spark, scratch) == old
    make_current(spark, scratch, new)
    assert current_version(spark, scratch + "/") == new


def test_a_publish_that_fails_midway_leaves_the_old_layer(spark, scratch, monkeypatch):
    one_relation(monkeypatch)
    good = table_set(spark, {"numbers": spark.range(4)})
    with pytest.raises(ValueError):
        publish.bind_current(good, scratch)
    assert {tuple(r) for r in publish.refresh_published(good, scratch).collect()} == {("first", 4), ("second", 2)}

    fails = F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id")
    monkeypatch.setattr(publish, "RELATIONS", [publish.RELATIONS[0], ("second", lambda t: t["numbers"].select(fails.cast("long").alias("id")), None)])
    with pytest.raises(Exception, match="made up"):
        publish.refresh_published(table_set(spark, {"numbers": spark.range(9)}), scratch)
    bound = publish.bind_current(good, scratch)
    assert (bound["first"].count(), bound["second"].count()) == (4, 2)

    publish.refresh_published(table_set(spark, {"numbers": spark.range(7)}), scratch)
    assert publish.bind_current(good, scratch)["first"].count() == 7
