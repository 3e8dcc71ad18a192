import os
import tempfile

import pytest
from pyspark.sql import functions as F


def test_publishing_stream_matches_full_publish(spark, sf001):
    import glob

    from pyspark.errors import AnalysisException

    from medalla import spec
    from medalla.plans import publish
    from medalla.sources.tables import TableSet
    from medalla.streaming import publishing

    work = tempfile.mkdtemp(prefix="medalla-pubstream-")
    base = f"{work}/tables"
    os.makedirs(base)
    for f in glob.glob(f"{sf001}/*.parquet"):
        name = os.path.basename(f)
        if name[: -len(".parquet")] not in [d.raw_table for d in spec.DOMAINS]:
            os.symlink(f, f"{base}/{name}")
    src = TableSet(spark, sf001)
    run_ids = sorted(r[0] for r in src["enrol_src"].select("run_id").distinct().collect())

    def land(runs):
        for d in spec.DOMAINS:
            src[d.raw_table].filter(F.col("run_id").isin(runs)).write.mode("append").partitionBy("run_id").parquet(
                f"{base}/{d.raw_table}.parquet")

    raw_paths = {d.raw_table: f"{base}/{d.raw_table}.parquet" for d in spec.DOMAINS}
    out = f"{work}/published"
    land(run_ids[:1])
    schemas = {d.raw_table: src[d.raw_table].schema for d in spec.DOMAINS}

    def fresh():
        return TableSet(spark, base, schemas=schemas)

    publishing.run_publishing(spark, fresh, raw_paths, out, f"{work}/ck", 1)
    land(run_ids[1:])
    publishing.run_publishing(spark, fresh, raw_paths, out, f"{work}/ck", 1)
    full = f"{work}/full"
    publish.publish_curated_layer(TableSet(spark, sf001), full).collect()

    def rows(path):
        try:
            df = spark.read.parquet(path).drop("processed_at")
        except AnalysisException:
            return None
        return df.select(*sorted(df.columns))

    for rel in [f"curated/{n}" for n, _b, _p in publish.RELATIONS if n not in ("ingestion_admin", "ingestion_dashboard")]:
        a, b = rows(f"{full}/{rel}"), rows(f"{out}/{rel}")
        if a is None or b is None:
            assert (a is None or a.count() == 0) and (b is None or b.count() == 0), rel
            continue
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, rel
